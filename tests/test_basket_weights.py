"""Tests that basket weights are encoded compactly and round-trip bit for bit."""

import numpy as np
import pyarrow as pa

from reelwise.models import baskets
from reelwise.operators.packed import PACKED, unpack


def test_weight_encoding_is_compact_and_lossless():
    rng = np.random.default_rng(1)
    strengths = rng.choice([1, 2, 3, 7], (500, 20), p=[0.85, 0.1, 0.04, 0.01])
    weights = strengths / np.sqrt(strengths**2 + rng.integers(0, 5000, strengths.shape))
    weights[0, :4] = 1.0, 1e-19, 2.0**-25, 0.3
    weights.sort()
    columns = {"items": [["i"] * 20] * 500, "wanted": [[True] * 20] * 500}
    (batch,) = baskets._pack_baskets(
        [pa.record_batch({**columns, "weights": weights.tolist()})]
    )
    assert batch[PACKED].field("scores").nbytes / weights.size < 3.5
    encoded_weights = unpack(pa.chunked_array([batch[PACKED]])).scores
    assert baskets._decode_weights(encoded_weights).tobytes() == weights.tobytes()
