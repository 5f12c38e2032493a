"""Removal of lines that many documents share, kept up to date as documents come and go.

An exact table counts, for each line key, the documents that hold it; adding or
deleting documents adds to the counts or takes off them, so every step can be undone.
Keys that reach the limit also stand in cuckoo filters, one for each shard of the keys,
which forget a key as easily as they learn it. A document's lines are first tested
against the filters; only hits are looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.word_hashes import mix

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Keys for each shard; its filter then takes 2 MB.
SHARD_KEYS = 500_000
#: Filters up to this size together are sent to the executors; beyond it all lines are looked up in the exact table.
SENT_BYTES = 64 << 20
#: Share of a filter's slots that may be taken before it is built anew.
FULLEST = 0.85
_SLOTS, _KICKS = 4, 500


def line_keys(text: bytes | None) -> list[bytes]:
    """A 128-bit key for each line: ends stripped of ASCII spaces, A-Z in lower case; b"" for a line without text."""
    lines = (line.strip(SPACES) for line in (text or b"").translate(LOWER).split(b"\n"))
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in lines]


def _columns(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The exact table (hi, lo, refs): for each line key, how many of these documents hold it.

    Each row of `docs` is a document. Tasks count before they send, so a line that all
    documents hold costs one row for each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refs: dict[bytes, int] = {}
        for batch in batches:
            for value in batch["text"].cast(pa.large_binary()).to_pylist():
                for key in {*line_keys(value)} - {b""}:
                    refs[key] = refs.get(key, 0) + 1
            if len(refs) > SHARD_KEYS:
                yield _rows(refs)
                refs = {}
        yield _rows(refs)

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "hi long, lo long, refs long")
    return counted.groupBy("hi", "lo").agg(F.sum("refs").alias("refs"))


def _rows(refs: dict[bytes, int]) -> pa.RecordBatch:
    keys = _columns(list(refs))
    return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(refs.values(), pa.int64())], ["hi", "lo", "refs"])


def add_documents(refs: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The exact table after these documents came."""
    return _changed(refs, count_lines(docs, text))


def delete_documents(refs: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The exact table after these documents, added before, are gone."""
    return _changed(refs, count_lines(docs, text).withColumn("refs", -F.col("refs")))


def _changed(refs: DataFrame, change: DataFrame) -> DataFrame:
    return refs.unionByName(change).groupBy("hi", "lo").agg(F.sum("refs").alias("refs")).where("refs > 0")


class CuckooFilter:
    """A set of keys in 16-bit fingerprints, four to a bucket, which also deletes."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(4, int(np.ceil(np.log2(max(keys, 1) / _SLOTS / 0.5)))), _SLOTS), np.uint16))

    def places(self, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        value = mix(lo.view(np.uint64))
        print_ = (value >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (value & np.uint64(len(self.table) - 1)).astype(np.int64)
        return print_, first, first ^ self.step(print_)

    def step(self, print_):
        return (mix(np.asarray(print_, np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def has(self, lo: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; never false for one that is."""
        print_, a, b = self.places(lo)
        return (self.table[a] == print_[:, None]).any(1) | (self.table[b] == print_[:, None]).any(1)

    def insert(self, lo: np.ndarray) -> None:
        for print_, a, b in zip(*self.places(lo)):
            for at in (a, b):
                if (free := np.flatnonzero(self.table[at] == 0)).size:
                    self.table[at, free[0]] = print_
                    break
            else:
                at = b
                for turn in range(_KICKS):
                    slot = turn % _SLOTS
                    print_, self.table[at, slot] = self.table[at, slot], print_
                    at = at ^ int(self.step(print_))
                    if (free := np.flatnonzero(self.table[at] == 0)).size:
                        self.table[at, free[0]] = print_
                        break
                else:
                    raise OverflowError("the filter is full; build it anew from the exact table")

    def delete(self, lo: np.ndarray) -> None:
        """Forget keys that were inserted."""
        for print_, a, b in zip(*self.places(lo)):
            at = a if (self.table[a] == print_).any() else b
            self.table[at, np.flatnonzero(self.table[at] == print_)[0]] = 0


def shard_filters(refs: DataFrame, min_docs: int) -> DataFrame:
    """One cuckoo filter (shard, shards, filter) for each shard of the keys found in `min_docs` documents or more."""
    common = refs.where(F.col("refs") >= min_docs)
    shards = max(1, -(-common.count() // SHARD_KEYS))

    def build(key: tuple, keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.sized(len(keys))
        made.insert(keys["lo"].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "shards": [shards], "filter": [made.table.tobytes()]})

    keyed = common.select(F.pmod("hi", F.lit(shards)).cast("int").alias("shard"), "lo")
    return keyed.groupBy("shard").applyInPandas(build, "shard int, shards int, filter binary")


def _crowded(filters: DataFrame, refs: DataFrame, min_docs: int) -> bool:
    """Whether some shard's keys take more than FULLEST of its filter's slots."""
    slots = filters.select("shard", "shards", (F.length("filter") / 2).alias("slots"))
    shards = filters.agg(F.max("shards")).first()[0] or 1
    held = refs.where(F.col("refs") >= min_docs).groupBy(F.pmod("hi", F.lit(shards)).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    return not held.join(slots, "shard").where(F.col("n") > FULLEST * F.col("slots")).isEmpty()


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int) -> DataFrame:
    """The filters after the exact table changed: keys that crossed the limit go in or out.

    Where a shard has outgrown its filter, all are built anew from the exact table.
    """
    if _crowded(filters, after, min_docs):
        return shard_filters(after, min_docs)
    shards = (filters.agg(F.max("shards")).first()[0]) or 1
    b, a = before.select("hi", "lo", F.col("refs").alias("b")), after.select("hi", "lo", F.col("refs").alias("a"))
    both = b.join(a, ["hi", "lo"], "full").na.fill(0, ["a", "b"])
    crossed = both.where((F.col("a") >= min_docs) != (F.col("b") >= min_docs)).select(
        F.pmod("hi", F.lit(shards)).cast("int").alias("shard"), "lo", (F.col("a") >= min_docs).alias("comes")
    )

    def fold(key: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(np.frombuffer(old["filter"][0], np.uint16).reshape(-1, _SLOTS).copy()) if len(old) else CuckooFilter.sized(2 * len(keys))
        kept.delete(keys["lo"][~keys["comes"]].to_numpy())
        kept.insert(keys["lo"][keys["comes"]].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "shards": [shards], "filter": [kept.table.tobytes()]})

    return filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(fold, "shard int, shards int, filter binary")


def drop_common_lines(
    docs: DataFrame, refs: DataFrame, filters: DataFrame, min_docs: int, text: str = "text", into: str = "lines"
) -> DataFrame:
    """All columns of `docs` and a struct `into`: n_lines, n_dropped (long) and kept (string).

    Lines whose key the exact table finds in `min_docs` documents or more are dropped, the
    others joined again. Lines without text always stay. A null text is one empty line.
    Repeated rows get equal results. A column of `docs` named like `into` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Copies of a text differ in their other columns, which keeps them from meeting in one task.
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    keyed = docs.select(
        F.struct("*").alias("row"), body.alias("text"), F.xxhash64(*hashed, body).alias("a"), F.xxhash64(F.lit(1), *hashed, body).alias("b")
    )
    size = filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    tables = None
    if size <= SENT_BYTES:
        sent = {r["shard"]: (r["shards"], r["filter"]) for r in filters.collect()}
        tables = docs.sparkSession.sparkContext.broadcast(sent)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if tables is None else {
            s: CuckooFilter(np.frombuffer(f, np.uint16).reshape(-1, _SLOTS)) for s, (_, f) in tables.value.items()
        }
        shards = 1 if tables is None else max([1, *(n for n, _ in tables.value.values())])
        for batch in batches:
            keys = [line_keys(t) for t in batch["text"].cast(pa.large_binary()).to_pylist()]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            place = np.concatenate([np.arange(len(k)) for k in keys]) if keys else row
            full = np.array([bool(k) for ks in keys for k in ks], bool)
            row, place, pair = row[full], place[full], _columns([k for ks in keys for k in ks])
            if known is not None:
                found, shard = np.zeros(len(row), bool), pair[:, 0] % shards
                for s, f in known.items():
                    mine = np.flatnonzero(shard == s)
                    found[mine] = f.has(np.ascontiguousarray(pair[mine, 1]))
                row, place, pair = row[found], place[found], pair[found]
            yield pa.RecordBatch.from_arrays(
                [batch["a"].take(pa.array(row)), batch["b"].take(pa.array(row)), pa.array(place, pa.int32()), pa.array(pair[:, 0]), pa.array(pair[:, 1])],
                ["a", "b", "place", "hi", "lo"],
            )

    lines = keyed.select("a", "b", "text").mapInArrow(hits, "a long, b long, place int, hi long, lo long")
    common = refs.where(F.col("refs") >= min_docs).select("hi", "lo")
    drops = lines.join(common, ["hi", "lo"], "left_semi").groupBy("a", "b").agg(F.collect_set("place").alias("drops"))
    marked = keyed.join(drops, ["a", "b"], "left").select("row", F.split("text", "\n").alias("lines"), "drops")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("drops", F.array().cast("array<int>")))
    marked = marked.select("row", "lines", places.alias("places"))
    return marked.select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != into],
        F.struct(
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("places")).cast("long").alias("n_dropped"),
            F.array_join(F.transform("places", lambda i: F.get("lines", i)), "\n").alias("kept"),
        ).alias(into),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", into: str = "lines") -> DataFrame:
    """`drop_common_lines` for documents judged by their own lines alone."""
    refs = count_lines(docs, text).where(F.col("refs") >= min_docs).checkpoint()
    return drop_common_lines(docs, refs, shard_filters(refs, min_docs), min_docs, text, into)
