"""Arrow batches as NumPy bytes or Python rows, in portions that bound a task's memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_BATCH_BYTES = 2 * 2**20
_ROWS_PER_BATCH = 256


def iter_text_batches(
    texts: pa.Array, size: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts, about ``size`` bytes at a time, as their UTF-8 bytes and their bounds in them.

    Text ``i`` of a slab is ``data[bounds[i]:bounds[i + 1]]``. Null counts as empty.
    """
    data, bounds = get_string_buffers(texts.fill_null(""))
    firsts = np.flatnonzero(np.diff(bounds[:-1] // size)) + 1
    for first, stop in pairwise([0, *firsts, len(texts)]):
        yield data[bounds[first] : bounds[stop]], bounds[first : stop + 1] - bounds[
            first
        ]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind an array of strings, and the strings' bounds in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(content or b"", np.uint8), bounds


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive bounds, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def map_text_batches(
    kernel: Callable[[np.ndarray, np.ndarray], pa.Array], text: Column, returns: str
) -> Column:
    """Apply ``kernel(data, bounds)``, which gives one value per text, to a text column."""

    @F.arrow_udf(returns)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(*slab) for slab in iter_text_batches(texts)])

    # Otherwise a filter on the result makes the optimizer run the kernel a second time.
    return apply_kernel.asNondeterministic()(text)


def map_partition_rows(
    frame: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition through a generator of rows, holding only a few of them at a time."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for first in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(first, _ROWS_PER_BATCH).to_pylist()
        )
        held, size = [], 0
        for row in transform(rows):
            held.append(row)
            size += sum(
                len(each) if isinstance(each, str | bytes) else 8
                for each in row.values()
            )
            if size >= TEXT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, arrow_schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow_schema)

    return frame.mapInArrow(run, struct)
