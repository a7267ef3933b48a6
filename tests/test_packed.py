"""Tests that packed lists round-trip bit for bit."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelwise.operators.packed import PACKED_TYPE, pack, unpack


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.none() | st.text(), st.floats()))))
@example(
    [
        [],
        [("", 0.0), ("öÿ\U0010ffff", -0.0), ("\0", 0.5), (None, 0.5)],
        [("a", 0.5)],
        [],
    ]
)
def test_pack_unpack_round_trip(lists):
    ids = pa.array([[id_ for id_, _ in row] for row in lists], pa.list_(pa.string()))
    scores = pa.array(
        [[score for _, score in row] for row in lists], pa.list_(pa.float64())
    )
    unpacked = unpack(
        pa.chunked_array([pack(ids[:1], scores[:1]), pack(ids[1:], scores[1:])])
    )
    assert unpacked.sizes.tolist() == list(map(len, lists))
    assert unpacked.ids.to_pylist() == ids.flatten().to_pylist()
    assert unpacked.scores.tobytes() == np.asarray(scores.flatten()).tobytes()


def test_unpack_empty_block_returns_empty_arrays():
    assert list(map(len, unpack(pa.chunked_array([], PACKED_TYPE)))) == [0, 0, 0]


def test_pack_rejects_invalid_utf8():
    # The corrupted ID is synthetic.
    ids = pa.ListArray.from_arrays([0, 1], pa.array([b"a\xff"]).view(pa.string()))
    with pytest.raises(ValueError, match="UTF-8"):
        pack(ids, pa.array([[1.0]]))
