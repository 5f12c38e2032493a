"""Runs of rows of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about so many bytes, to bound the working arrays.
RUN_BYTES = 4 << 20


def runs(batches: Iterator[pa.RecordBatch], text: str, most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about `most` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0)))
        at = 0
        while at < len(batch):
            end = min(at + 30_000, max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right"))))
            yield batch.slice(at, end - at)
            at = end
