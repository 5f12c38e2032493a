"""How the tokens of two tokenizers line up on the same texts.

Both tokenizers cut a text into pieces of bytes. Tokens that end at the same byte are linked,
and such ends cut a text into groups. Whole batches are handled as Arrow tables: token lists are
flattened, sizes added up for each text, and ends joined. Spark merges what batches counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.scratch import runs
from tarmac.operators.store import written

#: Counts of so many pairs of ids are sent to all executors (16 bytes each, before hashing); a larger table is joined by shuffling.
SENT_PAIRS = 1_000_000
#: Bytes of text aligned at a time; the tables on their tokens take about a hundred times as much.
LINKED_BYTES = 1 << 20
FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@dataclass
class Tokenizer:
    """Gives each text of an Arrow array, null for none, its list of ids; `pieces` has the bytes of each id."""

    encode: Callable[[pa.Array], pa.LargeListArray]
    pieces: pa.Array


def token_ends(tokens: pa.LargeListArray, tokenizer: Tokenizer) -> pa.Table:
    """Each token's text, id, place among all tokens, and the byte of its text at which it ends."""
    ids, doc = tokens.flatten(), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(pc.binary_length(tokenizer.pieces).cast(pa.int64()).take(ids))
    sizes = np.asarray(pc.fill_null(pc.list_value_length(tokens), 0))
    before = np.concatenate([[0], np.asarray(total)])[np.cumsum(sizes) - sizes]
    end = pc.subtract(total, pa.array(before).take(doc))
    return pa.table({"doc": doc.cast(pa.int64()), "end": end, "id": ids.cast(pa.int64()), "at": np.arange(len(ids))})


def faithful(tokens: pa.LargeListArray, tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Whether the bytes of each text's tokens, put together, are the text."""
    joined = tokenizer.pieces.take(tokens.flatten()).cast(pa.large_binary())
    size = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(joined)))])
    ends = size[np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(tokens)))])]
    data, whole = joined.buffers()[2] or pa.py_buffer(b""), texts.cast(pa.large_binary())
    spots = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset :]
    source = whole.buffers()[2] or pa.py_buffer(b"")
    return np.array([
        b - a == d - c and data.slice(a, b - a).equals(source.slice(c, d - c)) for a, b, c, d in zip(ends, ends[1:], spots, spots[1 : len(texts) + 1])
    ], bool)


def align(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> tuple[pa.StructArray, pa.LargeListArray, pa.LargeListArray]:
    """The FIELDS of each text, its different linked pairs, and how often it links each.

    A pair of ids (x, y) is the number x * len(b.pieces) + y. Null texts, and those that one
    of the tokenizers can't give back byte by byte, have no tokens.
    """
    coded = [t.encode(texts) for t in (a, b)]
    sound = pc.is_valid(texts).to_numpy(False)
    for tokens, tokenizer in zip(coded, (a, b)):
        sound = sound & faithful(tokens, tokenizer, pc.fill_null(texts, ""))
    rows = pa.array(np.arange(len(texts)), mask=~sound)
    coded = [tokens.take(rows) for tokens in coded]
    ends = [token_ends(tokens, tokenizer) for tokens, tokenizer in zip(coded, (a, b))]
    links = ends[0].join(ends[1], ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.add(pc.multiply(links["id"], len(b.pieces)), links["id_b"])
    pairs = pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    counts = [np.asarray(pc.fill_null(pc.list_value_length(t), 0)).astype(np.int64) for t in coded]
    last = [np.asarray(links[c]) for c in ("at", "at_b")]
    n_links = np.bincount(np.asarray(links["doc"]), minlength=len(texts))
    digests = group_digests([np.asarray(e["id"]) for e in ends], [np.asarray(e["doc"]) for e in ends], last, [len(t.pieces) for t in (a, b)], len(texts))
    fields = pa.StructArray.from_arrays([pa.array(c) for c in (*counts, n_links, n_links)] + [digests], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    spots = pa.array(np.searchsorted(np.asarray(pairs["doc"]), np.arange(len(texts) + 1)))
    return fields, *[pa.LargeListArray.from_arrays(spots, pairs[c].combine_chunks().cast(pa.int64())) for c in ("pair", "count_all")]


def group_digests(ids: list[np.ndarray], docs: list[np.ndarray], last: list[np.ndarray], sizes: list[int], n: int) -> pa.Array:
    """Each text's digest of its groups, written `a1,a2|b1;a3|b2,b3`; empty without tokens.

    `last` has the places of tokens that end a group. The texts of all ids, with what may
    follow them, stand in one Arrow array, and one take writes out the whole batch.
    """
    keys, words = [], []
    for side, (tokens, ends, size) in enumerate(zip(ids, last, sizes)):
        closes = np.zeros(len(tokens), bool)
        closes[ends] = True
        keys.append(2 * (np.cumsum(closes) - closes) + side)
        words.append(tokens + closes * size + 2 * sum(sizes[:side]))
    order = np.argsort(np.concatenate(keys), kind="stable")
    names = [pc.binary_join_element_wise(pa.array(np.arange(size)).cast(pa.string()), mark, "") for size, end in zip(sizes, "|;") for mark in (",", end)]
    text = pa.concat_arrays(names).cast(pa.large_string()).take(pa.array(np.concatenate(words)[order]))
    size = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(text)))])
    ends = size[np.searchsorted(np.concatenate(docs)[order], np.arange(n + 1))]
    data = memoryview(text.buffers()[2] or b"")
    return pa.array([sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])], pa.string())


def link_tokens(docs: DataFrame, tokenizers: Callable[[], tuple[Tokenizer, Tokenizer]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, the FIELDS, n_best and count_sum.

    `tokenizers` makes both tokenizers and is called in the tasks. A pair's count is how many
    links of the corpus join its ids; `count_sum` adds the counts of a document's links, and
    `n_best` counts those that no other link of the second id beats. A space is put before
    each text. Null and empty texts, and texts that a tokenizer alters, have zeros and an empty
    digest. Repeated rows and null ids are rows of their own; other columns are left out.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    body = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"))

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a, b), row = tokenizers(), TaskContext.get().partitionId() << 40
        for batch in runs(batches, "text", LINKED_BYTES):
            fields, pairs, times = align(batch["text"], a, b)
            numbers = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            columns = [numbers, batch["doc_id"], *fields.flatten(), pairs.cast(pa.list_(pa.int64())), times.cast(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", *fields.type.names, "pairs", "times"])

    linked = written(rows.mapInArrow(pair_up, f"row long, doc_id {kind}, {FIELDS}, pairs array<long>, times array<long>"), "links", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.table({"pair": batch["pairs"].flatten(), "times": batch["times"].flatten()})
            yield from flat.group_by("pair", use_threads=False).aggregate([("times", "sum")]).to_batches()

    size = len(tokenizers()[1].pieces)
    counts = linked.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    best = F.max("n").over(Window.partitionBy(F.col("pair") % size))
    counts = written(counts.select("pair", "n", (F.col("n") == best).cast("long").alias("best")), "pairs")
    sent = F.broadcast(counts) if counts.count() <= SENT_PAIRS else counts
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(sent, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    told = linked.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
    return told.drop("row")
