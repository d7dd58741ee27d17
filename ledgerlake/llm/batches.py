"""Arrow batches cut into pieces, so that what a task makes from texts at once stays small."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, text: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts start within the same ``size`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(lengths) - lengths) // size
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)
