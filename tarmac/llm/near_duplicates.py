"""Near-duplicate documents by consistent weighted sampling.

A document is a bag of five-word shingles weighted by TF-IDF. Improved
consistent weighted sampling draws shingles so that two documents draw the
same one as often as their weighted Jaccard similarity says. Draws are banded.
Texts that share a band are joined by the tree of their likeliest links, judged
by all of their draws. A few of these links for each text are verified on all
shingles of both texts, which joins most classes. Then all likely pairs that are
still in different classes are compared, however large the band.
The number of Spark jobs doesn't depend on the size of the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.scratch import runs
from tarmac.llm.sums import sum_over_tasks
from tarmac.llm.word_hashes import counted_shingles, halves, mix
from tarmac.operators.store import written

#: Document frequencies are kept in so many hashed counters, at any size of the corpus: 8 MB to send to each executor.
COUNTERS = 1 << 20
#: Tables of keys up to this length are sent to all executors, which spares the texts a shuffle.
SENT_KEYS = 500_000
#: Texts in one part of a larger band or group. Trees are grown within parts; where classes stay apart, each part then meets each other part.
PART_ROWS = 256
#: Links of each text that are verified first.
FIRST_LINKS = 3


@dataclass(frozen=True)
class Sampling:
    """`idf_pull` is how much more a shingle found once weighs than one found in every document.

    It is small on purpose: the copies of a large group make their own shingles frequent, and a
    strong weight would then set copies apart by the few words in which they differ.

    Each of the `bands` joins `band_draws` of the `draws`. As set here, texts of similarity 0.8 share
    a band with a chance of 0.999, texts of similarity 0.5 with one of 0.1. Links are verified if
    the share of equal draws is at most `allowance` below `similarity`.
    """

    words: int = 5
    similarity: float = 0.8
    draws: int = 100
    bands: int = 40
    band_draws: int = 8
    idf_pull: float = 0.1
    allowance: float = 0.1


def shingle_weights(docs: DataFrame, text: str, rules: Sampling) -> np.ndarray:
    """The IDF weight of each hashed counter, from the document frequencies over all documents.

    Each task sums its own counters, which Spark then adds up by block. A counter also
    holds what other shingles put there by chance; the mean and its noise are taken off.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(COUNTERS + 1)
        for batch in runs(batches, text):
            _, shingle, _ = counted_shingles(batch[text], rules.words)
            total[:-1] += np.bincount((shingle % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            total[-1] += len(batch)
        return total

    summed = sum_over_tasks(docs.select(text), count, COUNTERS + 1)
    found, n = summed[:-1], max(summed[-1], 1)
    chance = np.median(found)
    frequency = np.clip(found - chance - 4 * np.sqrt(chance), 1, n)
    return 1 + rules.idf_pull * np.log(n / frequency) / max(np.log(n), 1)


def draw(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, n_draws: int) -> np.ndarray:
    """`n_draws` consistent weighted samples for each text, as 64-bit names of what was drawn; 0 for texts without shingles.

    A shingle competes for one draw in each pass. Passes go on, with new hashes, over the
    texts that still lack draws, so long texts are read about once and short ones a few times.
    """
    drawn = np.zeros(n_docs * n_draws, np.uint64)
    turn = 0
    while len(doc):
        seed = mix(shingle + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        slot = doc * n_draws + (seed % np.uint64(n_draws)).astype(np.int64)
        open_ = drawn[slot] == 0
        at, seed, size = slot[open_], seed[open_], np.log(weight[open_])
        (a, b), (d, e) = halves(mix(seed + np.uint64(1))), halves(mix(seed + np.uint64(2)))
        r, c, beta = -np.log(a * b), -np.log(d * e), halves(seed)[0]
        step = np.floor(size / r + beta)
        rank = np.log(c) - r * (step - beta) - r
        least = np.full(len(drawn), np.inf)
        np.minimum.at(least, at, rank)
        won = rank == least[at]
        drawn[at[won]] = mix(seed[won] + step[won].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        lacking = (drawn.reshape(n_docs, n_draws) == 0).any(axis=1)[doc]
        doc, shingle, weight = doc[lacking], shingle[lacking], weight[lacking]
        turn += 1
    return drawn.reshape(n_docs, n_draws)


def sketch(doc: np.ndarray, shingle: np.ndarray, times: np.ndarray, n_docs: int) -> pa.Array:
    """Each text's shingles in 32 bits each: the lower 20 name the counter that holds the weight, and repeats differ in the others."""
    at = np.repeat(np.arange(len(doc)), times)
    turn = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    low = shingle[at] & np.uint64(2**32 - 1)
    again = np.where(turn > 0, mix(low + (turn.astype(np.uint64) << np.uint64(32))) & np.uint64(0xFFF00000), np.uint64(0))
    ends = np.searchsorted(doc[at], np.arange(n_docs + 1)).astype(np.int32) * 4
    return pa.BinaryArray.from_buffers(pa.binary(), n_docs, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer((low ^ again).astype(np.uint32))])


def likely_links(draws: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """The tree of strongest links (i, j, share of equal draws) between rows, without links below `least`."""
    if len(draws) == 2:
        same = float((draws[0] == draws[1]).mean())
        if same >= least:
            yield 0, 1, same
        return
    like = np.stack([(draws == row).mean(1) for row in draws])
    at = int(like.sum(1).argmax())
    best, via, open_ = like[at].copy(), np.full(len(draws), at), np.ones(len(draws), bool)
    for _ in range(len(draws) - 1):
        open_[at] = False
        at = int(np.where(open_, best, -1).argmax())
        if best[at] >= least:
            yield int(via[at]), at, float(best[at])
        nearer = open_ & (like[at] > best)
        best[nearer], via[nearer] = like[at][nearer], at


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sampling = Sampling()) -> DataFrame:
    """One row for each row of `docs`: doc_id, text_key, class_id, n_links.

    `class_id` is the smallest id of the documents that are linked, directly or over
    others, by a weighted Jaccard similarity of `rules.similarity` or more; `n_links`
    counts the different texts that this text was compared with and linked to. Copies
    share a class at any size of the group. Null and empty texts form one class, other
    texts without words are alike only if equal. Null ids take part and never name a
    class unless all ids of the class are null. `text_key` is a 64-bit hash of the text.
    """
    picks = np.random.default_rng(7).permuted(np.tile(np.arange(rules.draws), (rules.bands, 1)), axis=1)[:, : rules.band_draws]
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    sent = docs.sparkSession.sparkContext.broadcast(shingle_weights(source, "text", rules))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in runs(batches, "text"):
            doc, shingle, times = counted_shingles(batch["text"], rules.words)
            weight = times * sent.value[(shingle % np.uint64(COUNTERS)).astype(np.int64)]
            found = draw(doc, shingle, weight, len(batch), rules.draws)
            bands = np.zeros((len(batch), rules.bands), np.uint64) + np.arange(1, rules.bands + 1, dtype=np.uint64)
            for j in range(rules.band_draws):
                bands = mix(bands) + found[:, picks[:, j]]
            full = np.repeat(found[:, :1] != 0, rules.bands, axis=1)
            ends = np.concatenate([[0], np.cumsum(full.sum(axis=1))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(mix(bands)[full].view(np.int64)))
            draws = pa.array([d.tobytes() for d in (found >> np.uint64(56)).astype(np.uint8)], pa.binary())
            rows = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            columns = [rows, batch["doc_id"], batch["text_key"], lists, draws, sketch(doc, shingle, times, len(batch))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "text_key", "bands", "draws", "sketch"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    signed = written(source.mapInArrow(sign, f"row long, doc_id {id_type}, text_key long, bands array<long>, draws binary, sketch binary"), "signed")
    heads = written(signed.groupBy("text_key").agg(F.min("row").alias("head")), "heads")
    links = _links(signed, heads, sent, rules)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = connected_components(links).join(degree, "node")
    named = heads.join(classes, F.col("head") == F.col("node"), "left").select(
        "text_key", F.coalesce("component", "head").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    named = signed.select("doc_id", "text_key").join(named, "text_key")
    ids = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(ids, "component").select("doc_id", "text_key", "class_id", "n_links")


def _links(signed: DataFrame, heads: DataFrame, sent, rules: Sampling) -> DataFrame:
    """Verified links (a, b) between the first rows of different texts, enough to connect every class."""
    firsts = signed.join(heads.select(F.col("head").alias("row")), "row", "left_semi")
    banded = written(firsts.select("row", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = written(banded.join(shared, "band").select("row", "band", F.ceil(F.col("n") / PART_ROWS).alias("parts")), "met")
    part = F.pmod(F.xxhash64("row", "band"), "parts")
    grown = met.select("row", "band", part.alias("part")).join(signed.select("row", "draws"), "row")
    grown = grown.groupBy("band", "part").agg(F.collect_list(F.struct("row", "draws")).alias("members"))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.asarray(batch["members"].offsets)
            members = batch["members"].values
            rows, found = np.asarray(members.field("row")), set()
            draws = np.frombuffer(b"".join(members.field("draws").to_pylist()), np.uint8).reshape(len(rows), -1)
            for a, b in zip(ends, ends[1:]):
                for i, j, like in likely_links(draws[a:b], rules.similarity - rules.allowance):
                    found.add((*sorted((int(rows[a + i]), int(rows[a + j]))), like))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["a", "b", "like"])

    proposed = written(grown.select("members").mapInArrow(propose, "a long, b long, like double").distinct(), "proposed")
    ends = proposed.select(F.explode(F.array("a", "b")).alias("node"), "a", "b", "like")
    strong = ends.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("like", "a", "b")), False), 1, FIRST_LINKS).alias("best"))
    first = written(strong.select(F.inline("best")).select("a", "b").distinct(), "first")
    links = _verified(signed, first, sent, rules)
    # A tree reaches every likely link of its part. Where a band has several parts, all of its texts are one group.
    large = met.where("parts > 1")
    stars = large.join(large.groupBy("band").agg(F.min("row").alias("first")), "band").select("row", "first").distinct()
    groups = connected_components(proposed.select("a", "b").union(stars))
    return links.union(_between_classes(groups, connected_components(links), signed, sent, rules))


def _between_classes(groups: DataFrame, classes: DataFrame, signed: DataFrame, sent, rules: Sampling) -> DataFrame:
    """Verified links (a, b) that lead from one class to another, among all pairs of each group (node, component).

    Each part of a group meets each other part in a task of its own, which returns no more links than join its classes.
    """
    own = classes.select("node", F.col("component").alias("class"))
    placed = groups.join(own, "node", "left").select(F.col("node").alias("row"), "component", F.coalesce("class", "node").alias("class"))
    mixed = placed.groupBy("component").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    placed = placed.join(mixed.where("low <> high").select("component", "parts"), "component")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), "parts")).join(signed.select("row", "draws", "sketch"), "row")
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = dealt.groupBy("component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.asarray(batch["members"].offsets)
            for start, end in zip(ends, ends[1:]):
                members = batch["members"].values.slice(start, end - start)
                columns = [members.field(c) for c in ("row", "class", "draws", "sketch")]
                found = list(_joining_links(*columns, sent.value, rules))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    lists = met.agg(F.collect_list(F.struct("row", "class", "draws", "sketch")).alias("members")).select("members")
    return written(lists.mapInArrow(compare, "a long, b long").distinct(), "joining")


def _joining_links(row: pa.Array, own: pa.Array, draws: pa.Array, sketches: pa.Array, weights: np.ndarray, rules: Sampling) -> Iterator[tuple[int, int]]:
    """Links between the classes `own` of some rows, until no likely pair of different classes is left."""
    rows, own = np.asarray(row), np.array(own)
    names, times = np.unique(own, return_counts=True)
    if len(names) == 1:
        return
    drawn = np.frombuffer(b"".join(draws.to_pylist()), np.uint8).reshape(len(rows), -1)
    keys = [np.frombuffer(s, np.uint32) for s in sketches.to_pylist()]
    owner, flat = np.repeat(np.arange(len(rows)), [len(k) for k in keys]), np.concatenate(keys)
    total = np.bincount(owner, weights[flat % COUNTERS], minlength=len(rows))
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    # Every pair of classes has a row outside the most frequent one.
    for i in np.flatnonzero(own != names[times.argmax()]):
        near = (own != own[i]) & ((drawn == drawn[i]).mean(1) >= rules.similarity - rules.allowance)
        if not near.any():
            continue
        low, high = np.searchsorted(flat, keys[i]), np.searchsorted(flat, keys[i], "right")
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        common = np.bincount(owner[at], weights[flat[at] % COUNTERS], minlength=len(rows))
        for j in np.flatnonzero(near & (common >= rules.similarity * (total + total[i] - common))):
            if own[j] != own[i]:
                yield min(int(rows[i]), int(rows[j])), max(int(rows[i]), int(rows[j]))
                own[own == own[j]] = own[i]


def _verified(signed: DataFrame, pairs: DataFrame, sent, rules: Sampling) -> DataFrame:
    """The pairs (a, b) whose texts have a weighted Jaccard similarity of `rules.similarity` or more."""
    few = F.broadcast(pairs) if pairs.count() <= SENT_KEYS else pairs
    left, right = (signed.join(few, F.col("row") == F.col(end)).select("a", "b", F.col("sketch").alias(f"sketch_{end}")) for end in ("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "sketch_a"):
            keys = []
            for side in ("sketch_a", "sketch_b"):
                size = np.asarray(pa.compute.binary_length(batch[side])) // 4
                pair = np.repeat(np.arange(len(batch), dtype=np.uint64), size)
                keys.append(pair << np.uint64(32) | np.frombuffer(b"".join(batch[side].to_pylist()), np.uint32))
            key = np.sort(np.concatenate(keys))
            pair, weight = (key >> np.uint64(32)).astype(np.int64), sent.value[(key % np.uint64(COUNTERS)).astype(np.int64)]
            same = np.flatnonzero(key[1:] == key[:-1])
            common = np.bincount(pair[same], weight[same], minlength=len(batch))
            total = np.bincount(pair, weight, minlength=len(batch)) - common
            yield batch.select(["a", "b"]).filter(pa.array(common >= rules.similarity * total))

    return written(left.join(right, ["a", "b"]).mapInArrow(compare, "a long, b long"), "links")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sampling = Sampling()) -> DataFrame:
    """The columns of `docs` for one row of each near-duplicate class, the one with the smallest id (then text).

    Of rows that are equal in id and text one stays. Null and empty texts are one class.
    """
    classes = near_duplicate_classes(docs, doc_id, text, rules)
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(F.xxhash64("first.doc_id", "first.text_key").alias("mark"))
    mark = F.xxhash64(F.col(doc_id), F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    keyed = docs.select(F.struct("*").alias("row"), mark.alias("mark"))
    return keyed.join(first, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")
