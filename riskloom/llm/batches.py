"""Keep a Python worker's memory low while it reads Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Data that is worked on at a time within an Arrow batch; a larger row is handled alone.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches that hold about ``limit`` bytes of a text, binary or list column."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        own = batch[column]
        width = own.type.value_type.bit_width // 8 if pa.types.is_list(own.type) else 1
        offsets = np.frombuffer(own.buffers()[1], np.int32, batch.num_rows + 1, 4 * own.offset)
        size = (offsets[1:].astype(np.int64) - offsets[0]) * width
        starts = [0, *(np.flatnonzero(np.diff(size // limit)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
