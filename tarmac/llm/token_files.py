"""Token ids of a corpus in compressed files that can be searched without unpacking them.

Documents are put in order of their ids and cut into shards. A shard's tokens are kept as a
wavelet matrix: one plane of bits for each binary digit of the ids, highest first, where each
plane holds the tokens sorted by the digits before. Counting the ones before a place leads from
plane to plane, which answers what stands at a place, how often a token comes before it, and
where its n-th occurrence is. Each shard is a Parquet file of its own, written and read by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.byte_vocabulary import byte_encoding
from tarmac.llm.scratch import RUN_BYTES, runs
from tarmac.llm.stretch_codes import StretchEncoder
from tarmac.operators.store import written

#: Tokens in a shard; only a longer document makes a larger one.
SHARD_TOKENS = 1 << 24
#: Bits between two stored counts of ones.
STEP = 512


class WaveletMatrix:
    """A sequence of numbers as planes of bits, with counts of ones for every STEP bits."""

    def __init__(self, n: int, planes: list[bytes]):
        self.n = n
        self.bits = [np.frombuffer(p, np.uint8) for p in planes]
        self.before = []
        for bits in self.bits:
            ones = np.bitwise_count(bits).astype(np.int64)
            steps = np.add.reduceat(ones, np.arange(0, len(ones), STEP // 8)) if len(ones) else ones
            self.before.append(np.concatenate([[0], np.cumsum(steps)]))
        self.zeros = [n - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes = []
        for digit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> values.dtype.type(digit)) & values.dtype.type(1) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the sorting from the last plane to the first."""
        out = np.zeros(self.n, np.uint32)
        for digit, (bits, zeros) in enumerate(zip(reversed(self.bits), reversed(self.zeros))):
            ones = np.unpackbits(bits, count=self.n, bitorder="little").view(bool)
            sorted_, out = out, np.empty(self.n, np.uint32)
            out[~ones] = sorted_[:zeros]
            out[ones] = sorted_[zeros:] | np.uint32(1 << digit)
        return out

    def _ones(self, plane: int, at: int) -> int:
        """Ones before `at` in a plane."""
        step = at // STEP
        bits = self.bits[plane][step * STEP // 8 : -(-at // 8)]
        rest = int.from_bytes(bits.tobytes(), "little") & ((1 << (at - step * STEP)) - 1)
        return int(self.before[plane][step]) + rest.bit_count()

    def __getitem__(self, at: int) -> int:
        """The number at a place."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.bits[plane][at >> 3]) >> (at & 7) & 1
            ones = self._ones(plane, at)
            at, value = (zeros + ones if bit else at - ones), value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value between two places stand below the last plane."""
        if value >> len(self.bits):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            one = value >> (len(self.bits) - 1 - plane) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value stands in a stretch of the sequence."""
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def find(self, value: int) -> np.ndarray:
        """All places of a value in order, from the last plane back to the first."""
        a, b = self._range(value, 0, self.n)
        at = np.arange(a, b)
        for plane in reversed(range(len(self.bits)) if len(at) else ()):
            one = value >> (len(self.bits) - 1 - plane) & 1
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return at

    def _select(self, plane: int, one: int, nth: np.ndarray) -> np.ndarray:
        """Places of the n-th ones or zeros of a plane, counted from 0; `nth` ascends."""
        steps = np.arange(len(self.before[plane])) * STEP
        before = self.before[plane] if one else steps - self.before[plane]
        step = np.searchsorted(before, nth, "right") - 1
        found = np.empty(len(nth), np.int64)
        for s in np.unique(step):
            bits = np.unpackbits(self.bits[plane][s * STEP // 8 : (s + 1) * STEP // 8], bitorder="little")
            mine = step == s
            found[mine] = s * STEP + np.flatnonzero(bits == one)[nth[mine] - before[s]]
        return found


@cache
def _encoder(file: str) -> StretchEncoder:
    """One for each worker, so that words stay known from task to task."""
    encoding = byte_encoding(file)
    return StretchEncoder(lambda parts: [encoding.encode(p, allowed_special="all") for p in parts])


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode all texts with a byte-level BPE `tokenizer` file, and write them to files, one for each shard; returns the table of the files.

    Documents stand in ascending order of `doc_id` (null first, equal ids in order of a hash of
    the text), each ended by `end_id`. Null and empty texts have that one token. Strings of
    special tokens in a text become these tokens. Columns: part and before (where the shard
    stands: its part of the order, and the tokens before it in that part), doc_ids and ends
    (each document's id and where its tokens end in the shard), n_tokens, planes.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "part int, before long, n_tokens long, doc_ids array<long>, ends array<long>, planes array<binary>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = _encoder(os.path.abspath(tokenizer)), TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in runs(batches, "text", min(RUN_BYTES, 2 * shard_tokens)):
            coded = encode(batch["text"])
            size = np.asarray(pc.list_value_length(coded)).astype(np.int64)
            ids = np.insert(np.asarray(coded.flatten()), np.cumsum(size), np.uint32(end_id))
            names.append(batch["doc_id"]), sizes.append(size + 1), tokens.append(ids)
            held += len(ids)
            if held >= shard_tokens:
                yield _shard(part, before, names, sizes, tokens)
                before, held, names, sizes, tokens = before + held, 0, [], [], []
        if names:
            yield _shard(part, before, names, sizes, tokens)

    return written(rows.mapInArrow(pack, schema), "tokens", maxRecordsPerFile="1", compression="zstd")


def _shard(part: int, before: int, names: list[pa.Array], sizes: list[np.ndarray], tokens: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum(np.concatenate(sizes))
    matrix = WaveletMatrix.build(np.concatenate(tokens))
    planes = [b.tobytes() for b in matrix.bits]
    whole = [[part], [before], [matrix.n], [pa.concat_arrays(names)], [ends], [planes]]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(whole, kinds)], ["part", "before", "n_tokens", "doc_ids", "ends", "planes"])


def read_documents(files: DataFrame) -> DataFrame:
    """What the files hold: doc_id, start (tokens of all documents before), n_tokens and the crc32 of the ids as little-endian 32-bit numbers.

    The driver adds up one number for each part of the order, of which there are as many as tasks wrote.
    """
    totals = sorted(tuple(r) for r in files.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = dict(zip([p for p, _ in totals], accumulate([n for _, n in totals], initial=0)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, before, n, names, ends, planes = (batch[c][i] for c in batch.schema.names)
                data = WaveletMatrix(n.as_py(), planes.as_py()).values().astype("<u4").tobytes()
                ends = np.concatenate([[0], np.asarray(ends.values)])
                sums = [crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
                first = starts[part.as_py()] + before.as_py()
                columns = [names.values, pa.array(first + ends[:-1]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: doc_id and place (from 0 in the document), found in the planes without unpacking the tokens."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                n, names, ends, planes = (batch[c][i] for c in batch.schema.names)
                at = WaveletMatrix(n.as_py(), planes.as_py()).find(token)
                ends = np.asarray(ends.values)
                doc = np.searchsorted(ends, at, "right")
                place = at - np.concatenate([[0], ends])[doc]
                yield pa.RecordBatch.from_arrays([names.values.take(pa.array(doc)), pa.array(place)], ["doc_id", "place"])

    return files.select("n_tokens", "doc_ids", "ends", "planes").mapInArrow(search, "doc_id long, place long")
