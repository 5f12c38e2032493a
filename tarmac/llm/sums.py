"""Sums of long vectors over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers in the piece of a vector that one row carries.
PIECE = 1 << 14


def sum_over_tasks(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of what `count` makes of each task's rows: a vector of `size` numbers.

    Spark adds the vectors up piece by piece, so the driver gets one vector however many tasks there are.
    """

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(count(batches), np.float64)
        if total.any():
            yield _rows({i: total[i * PIECE : (i + 1) * PIECE] for i in range(-(-size // PIECE))})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rows({key[0].as_py(): sum(np.frombuffer(v.as_buffer()) for batch in batches for v in batch["numbers"])})

    schema = "piece int, numbers binary"
    summed = rows.mapInArrow(one, schema).groupBy("piece").applyInArrow(add, schema).collect()
    if not summed:
        return np.zeros(size)
    return np.concatenate([np.frombuffer(r.numbers) for r in sorted(summed, key=lambda r: r.piece)])


def _rows(pieces: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(pieces, pa.int32()), pa.array([p.tobytes() for p in pieces.values()], pa.binary())], ["piece", "numbers"]
    )
