"""Convert neighbour tables to one row per list, the format used for shuffles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.columns import ITEM, NEIGHBOR, SIMILARITY
from reelwise.operators.arrays import encode
from reelwise.operators.packed import PACKED, PACKED_DDL, pack


def collect_neighbor_lists(edges: DataFrame, packed: bool = False) -> DataFrame:
    """Collect neighbours into arrays without a shuffle, so an item's list may span several rows.

    If ``packed`` is set, a single ``packed`` column replaces the neighbour and similarity columns.
    """
    dtypes = {name: dtype for name, dtype in edges.dtypes if name != ITEM}

    def group_by_item(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            item_ids, (codes,) = encode(pa.chunked_array([batch[ITEM]]))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(codes))), pa.int32())
            sorted_batch = batch.take(np.argsort(codes, kind="stable"))
            lists = {
                name: pa.ListArray.from_arrays(offsets, sorted_batch[name])
                for name in dtypes
            }
            if packed:
                lists[PACKED] = pack(lists.pop(NEIGHBOR), lists.pop(SIMILARITY))
            yield pa.record_batch({ITEM: item_ids, **lists})

    fields = {name: f"{name} array<{dtype}>" for name, dtype in dtypes.items()}
    if packed:
        del fields[NEIGHBOR], fields[SIMILARITY]
        fields[PACKED] = PACKED_DDL
    return edges.mapInArrow(
        group_by_item, ", ".join([f"{ITEM} string", *fields.values()])
    )
