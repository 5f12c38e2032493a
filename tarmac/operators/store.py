"""Parquet tables of one warehouse, with upserts and an append-only marker log.

Parquet tables cannot ``MERGE``. Every write here goes to a folder of its own,
and a table is whatever its newest published list names: the schema and the
folders that hold live rows. The list is written beside the table and renamed
into place after the data, so readers see all of a write or nothing of it. A
write that was killed leaves files that no list names, and running it again
starts afresh. An upsert rewrites only the partitions that its batch touches;
rows never move between partitions because the partition value is a function
of the key.

The marker of a job is written last, so a stop between the table write and
the marker write leaves the increment to be read again; upserts are
idempotent, so the rerun ends as one clean run.

One job at a time may write a table. Replaced folders stay for readers that
still use them; remove those that no list names when no reader is left.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.timeparse import ntz_lit
from tarmac.operators.contracts import Rule, enforce
from tarmac.operators.dedup import latest_per_key
from tarmac.operators.keys import BROADCAST_MAX_ROWS, bounded_broadcast

MARKERS = "load_markers"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running jobs")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def written(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """``rows`` as a Parquet table below spark.checkpoint.dir, for later steps of the same job.

    A lost executor costs no earlier step. Columns are compressed, which ``checkpoint()``
    doesn't do, and later steps read only those they use.
    """
    folder = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class Published:
    """What a table holds after its ``number``-th write: its schema and its live folders, relative to the table."""

    number: int
    schema: StructType
    folders: list[str]


class RepeatedKeys(ValueError):
    """A batch holds several rows for one key, so a merge can't tell which is meant."""

    def __init__(self, name: str, rows: int, keys: int):
        self.rows, self.keys = rows, keys
        super().__init__(f"{keys} keys come more than once among {rows} rows for {name}")


@dataclass(frozen=True)
class Merged:
    """What a merge did with the rows of its batch."""

    inserted: int
    updated: int
    unchanged: int


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def replace_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """``target`` without the keys ``batch`` carries, plus ``batch``: an upsert as a DataFrame.

    The batch's keys are broadcast when they fit, so the target is filtered
    map-side instead of being shuffled.
    """
    batch_keys = bounded_broadcast(batch.select(*keys).distinct())
    kept = target.join(batch_keys, key_match(target, batch_keys, keys, null_safe), "left_anti")
    return kept.unionByName(batch)


def changed_rows(
    batch: DataFrame, stored: DataFrame, columns: Sequence[str], keys: Sequence[str] | None = None
) -> DataFrame:
    """Rows of ``batch`` that ``stored`` does not hold with equal ``columns`` (nulls equal).

    With ``keys``, stored rows are first narrowed (map-side, when the batch's
    keys fit a broadcast) to the keys the batch carries.
    """
    right = stored.select(*columns)
    if keys:
        batch_keys = batch.select(*keys).distinct()
        shipped = bounded_broadcast(batch_keys)
        if shipped is not batch_keys:
            right = right.join(shipped, key_match(right, shipped, keys, True), "left_semi")
    return batch.join(right, key_match(batch, right, columns, True), "left_anti")


class TableStore:
    """The tables of one warehouse, each a folder of Parquet files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether a write of the table has ever been completed."""
        return self._published(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table as its last completed write left it; empty tables keep their schema."""
        state = self._published(name)
        if state is None:
            raise LookupError(f"no table {name} in {self.root}")
        if not state.folders:
            return self.spark.createDataFrame([], state.schema)
        reader = self.spark.read.schema(state.schema).option("basePath", self.path(name))
        return reader.parquet(*[f"{self.path(name)}/{f}" for f in state.folders]).select(*state.schema.names)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create table ``name`` from ``df`` (only when it does not exist yet)."""
        if self.exists(name):
            raise ValueError(f"table {name} exists in {self.root}")
        self.replace(name, df, partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Make ``df`` the whole table; it may be computed from the table itself."""
        self._publish(name, df.schema, self._write_folders(name, df, partition_by))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an unpartitioned table, which starts with them if there is none."""
        state = self._published(name)
        schema = state.schema if state else df.schema
        added = self._write_folders(name, df.select(*schema.names), None)
        self._publish(name, schema, (state.folders if state else []) + added)

    def upsert(
        self,
        name: str,
        batch: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        null_safe: bool = False,
        newest_by: Sequence[str] | None = None,
        rules: Sequence[Rule] = (),
    ) -> None:
        """Insert new keys and overwrite every column of matched keys; never deletes.

        With ``partition_by``, only the partitions holding batch rows are read
        and rewritten. With ``newest_by``, a stored row is replaced only by a
        batch row that is newer under those columns, so batches may arrive in
        any order and a replayed batch changes nothing. A batch that breaks one
        of ``rules`` is refused with ``ContractViolation`` before anything is written.
        """
        state = self._published(name)
        if state is None:
            self.write(name, enforce(batch, rules) if rules else batch, partition_by)
            return
        # Computed once, for the rules, the partitions it touches, its keys and the merge.
        batch = batch.select(*state.schema.names)
        batch = enforce(batch, rules) if rules else written(batch, "batch")
        target = self.read(name)
        if partition_by:
            touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
            if not touched:
                return
            target = target.where(F.col(partition_by).isin(touched))
        if newest_by:
            merged = latest_per_key(target.unionByName(batch), keys, [F.col(c).desc() for c in newest_by])
        else:
            merged = replace_rows(target, batch, keys, null_safe)
        folders = self._write_folders(name, merged, partition_by)
        replaced = {f.split("/")[-1] for f in folders}
        kept = [f for f in state.folders if f.split("/")[-1] not in replaced] if partition_by else []
        self._publish(name, state.schema, kept + folders)

    def merge(self, name: str, batch: DataFrame, keys: Sequence[str], values: Sequence[str], partition_by: str) -> Merged:
        """Upsert the rows whose key is new or whose ``values`` differ from the stored row's, and count them.

        A batch that repeats a key is refused with ``RepeatedKeys`` before anything is written.
        The rows are counted by the job that writes them.
        """
        batch = written(batch, "batch")
        per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(partition_by).alias("part"))
        rows, repeated, touched = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 1), F.collect_set("part")).first()
        if repeated:
            raise RepeatedKeys(name, rows, repeated)
        state = self._published(name)
        if state is None or not rows:
            if state is None:
                self.write(name, batch, partition_by)
            return Merged(rows, 0, 0)
        names = state.schema.names
        old = self.read(name).where(F.col(partition_by).isin(touched))
        # A batch that fits goes to the stored rows, which are then copied without a shuffle.
        shipped = F.broadcast(batch) if rows <= BROADCAST_MAX_ROWS else batch
        same = " and ".join(f"_new.{c} <=> _old.{c}" for c in values)
        stored = old.select(F.struct("*").alias("_old")).join(
            shipped.select(F.struct(*names).alias("_new")), F.expr(" and ".join(f"_new.{k} = _old.{k}" for k in keys)), "left"
        ).selectExpr("_old", "_new", f"case when _new is null then 'absent' when {same} then 'unchanged' else 'updated' end as fate")
        known = old.select(*keys).join(shipped.select(*keys), list(keys), "left_semi")
        fresh = batch.join(known, list(keys), "left_anti").select(F.struct(*names).alias("row"), F.lit("inserted").alias("fate"))
        seen = Observation()
        counted = stored.selectExpr("if(fate = 'updated', _new, _old) as row", "fate").unionByName(fresh)
        counted = counted.observe(seen, *[F.expr(f"count_if(fate = '{f}') as {f}") for f in ("inserted", "updated", "unchanged")])
        folders = self._write_folders(name, counted.select("row.*"), partition_by)
        replaced = {f"{partition_by}={value}" for value in touched}
        self._publish(name, state.schema, [f for f in state.folders if f.split("/")[-1] not in replaced] + folders)
        return Merged(**seen.get)

    def exchange(
        self, name: str, gone: DataFrame, rows: DataFrame, keys: Sequence[str], partition_by: str, null_safe: bool = False
    ) -> None:
        """Delete the keys in ``gone`` and insert ``rows``, which have no other keys; reads only the partitions that ``gone`` names."""
        state = self._published(name)
        gone, rows = written(gone.select(*keys, partition_by).distinct(), "gone"), written(rows.select(*state.schema.names), "rows")
        touched = [r[0] for r in gone.select(partition_by).distinct().collect()]
        target = self.read(name).where(F.col(partition_by).isin(touched))
        left = target.join(gone, key_match(target, gone, keys, null_safe), "left_anti").unionByName(rows)
        folders = self._write_folders(name, left, partition_by)
        replaced = {f"{partition_by}={value}" for value in touched}
        self._publish(name, state.schema, [f for f in state.folders if f.split("/")[-1] not in replaced] + folders)

    def replace_where(self, name: str, predicate: Column, rows: DataFrame) -> None:
        """Delete the rows matching ``predicate`` and insert ``rows``; repeatable."""
        state = self._published(name)
        if state is not None:
            kept = self.read(name).where(~F.coalesce(predicate, F.lit(False)))
            rows = kept.unionByName(rows.select(*kept.columns))
        self._publish(name, rows.schema, self._write_folders(name, rows, None))

    # ---- published lists ----------------------------------------------------

    def _files(self, path: str):
        """The file system of ``path`` (local, HDFS or an object store) and ``path`` as it names it."""
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), at

    def _names(self, path: str) -> list[str]:
        fs, at = self._files(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(at)) if fs.exists(at) else []

    def _write_folders(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        """Write ``df`` to a new folder of the table; returns the folders that hold its rows."""
        folder = f"write=w{uuid.uuid4().hex}"
        if not partition_by:
            df.write.parquet(f"{self.path(name)}/{folder}")
            return [folder]
        df.write.partitionBy(partition_by).parquet(f"{self.path(name)}/{folder}")
        return [f"{folder}/{p}" for p in self._names(f"{self.path(name)}/{folder}") if p.startswith(f"{partition_by}=")]

    def _published(self, name: str) -> Published | None:
        lists = [n for n in self._names(f"{self.path(name)}/_published") if n.endswith(".json")]
        if not lists:
            return None
        fs, at = self._files(f"{self.path(name)}/_published/{lists[-1]}")
        stream = fs.open(at)
        try:
            state = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Published(int(lists[-1].removesuffix(".json")), StructType.fromJson(state["schema"]), state["folders"])

    def _publish(self, name: str, schema: StructType, folders: list[str]) -> None:
        """Make ``folders`` the table's live ones, in one step."""
        state = self._published(name)
        number = state.number + 1 if state else 1
        fs, draft = self._files(f"{self.path(name)}/_published/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}), "utf-8"))
        stream.close()
        if not fs.rename(draft, self._files(f"{self.path(name)}/_published/{number:012d}.json")[1]):
            raise RuntimeError(f"another job has written table {name} in {self.root}")

    # ---- load markers -------------------------------------------------------

    def marker(self, job: str) -> dt.datetime | None:
        """Current high-water mark of ``job``: its largest marker row, or None before its first load."""
        if not self.exists(MARKERS):
            return None
        return self.read(MARKERS).where(F.col("job") == job).agg(F.max("loaded_ts")).first()[0]

    def last_marker(self) -> dt.datetime | None:
        """The largest marker of all jobs, or None before the first load."""
        return self.read(MARKERS).agg(F.max("loaded_ts")).first()[0] if self.exists(MARKERS) else None

    def advance_marker(self, job: str, loaded_ts: dt.datetime | None) -> bool:
        """Append ``(job, loaded_ts)`` to the marker log; nothing when ``loaded_ts`` is None."""
        if loaded_ts is None:
            return False
        row = self.spark.range(1).select(F.lit(job).alias("job"), ntz_lit(loaded_ts).alias("loaded_ts"))
        self.append(MARKERS, row)
        return True

    def seed_markers(self, markers: DataFrame) -> None:
        """Start the marker log from an existing one (``job``, ``loaded_ts``)."""
        self.append(MARKERS, markers.select("job", F.col("loaded_ts").cast("timestamp_ntz")))
