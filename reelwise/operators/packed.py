"""Lossless compression of id and score lists to reduce shuffle size.

As Spark arrays, a short id and its score take 24 bytes, or about 15 after shuffle compression.
Here each list's ids are deflated together, and each score is XORed with the previous one and stored
without its high zero bytes. That leaves few bytes per score in a sorted list, and none for a tie.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.operators.arrays import list_lengths

PACKED = "packed"
PACKED_TYPE = pa.struct({"ids": pa.binary(), "scores": pa.binary()})
PACKED_DDL = f"{PACKED} struct<ids: binary, scores: binary>"

# Bytes from 0xF6 up never occur in UTF-8. 0xF6 marks a null id, and the next nine values terminate
# an id and encode the byte width of its score.
_NULL_MARKER = 0xF6
_END_MARKER = _NULL_MARKER + 1


class FlattenedLists(NamedTuple):
    """The concatenated ids and scores of several lists, with the length of each list."""

    sizes: np.ndarray
    ids: pa.ChunkedArray
    scores: np.ndarray


def pack(ids: pa.ListArray, scores: pa.ListArray) -> pa.StructArray:
    """Encode each id list and its equal-length score list as one ``PACKED_TYPE`` value."""
    sizes = list_lengths(ids)
    offsets = _lengths_to_offsets(sizes)
    bits = np.asarray(scores.flatten(), "<f8").view("<u8")
    xor_deltas = bits ^ np.roll(bits, 1)
    list_starts = offsets[:-1][sizes > 0]
    xor_deltas[list_starts] = bits[list_starts]
    widths = np.searchsorted(256 ** np.arange(8, dtype=np.uint64), xor_deltas, "right")
    score_bytes = xor_deltas.view(np.uint8)[_leading_byte_mask(widths)]

    binary_ids = ids.flatten().cast(pa.binary())
    end_markers = pa.array([bytes([_END_MARKER + width]) for width in range(9)]).take(
        widths
    )
    terminated_ids = pc.binary_join_element_wise(
        binary_ids.fill_null(bytes([_NULL_MARKER])), end_markers, b""
    )
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(offsets, terminated_ids), b""
    ).to_pylist()
    marker_count = np.count_nonzero(
        np.frombuffer(b"".join(payloads), np.uint8) >= _NULL_MARKER
    )
    if marker_count > len(binary_ids) + binary_ids.null_count:
        raise ValueError("ids must be valid UTF-8")
    arrays = pa.array(map(_deflate, payloads), pa.binary()), _to_binary_array(
        score_bytes, _lengths_to_offsets(widths)[offsets]
    )
    return pa.StructArray.from_arrays(arrays, fields=list(PACKED_TYPE))


def unpack(packed: pa.ChunkedArray) -> FlattenedLists:
    """Decode the output of ``pack`` into the original ids and scores, flattened."""
    compressed_ids, score_bytes = (field.to_pylist() for field in packed.flatten())
    payloads = [zlib.decompress(blob, -zlib.MAX_WBITS) for blob in compressed_ids]
    id_bytes = np.frombuffer(b"".join(payloads), np.uint8)
    end_positions = np.flatnonzero(id_bytes >= _END_MARKER)
    offsets = np.searchsorted(
        end_positions, _lengths_to_offsets(list(map(len, payloads)))
    )
    binary_ids = _to_binary_array(
        id_bytes[id_bytes < _END_MARKER],
        np.append(0, end_positions - np.arange(len(end_positions))),
    )
    ids = pc.if_else(
        pc.equal(binary_ids, bytes([_NULL_MARKER])), None, binary_ids
    ).view(pa.string())

    xor_deltas = np.zeros(len(end_positions) + 1, "<u8")
    byte_mask = _leading_byte_mask(id_bytes[end_positions] - _END_MARKER)
    xor_deltas[1:].view(np.uint8)[byte_mask] = np.frombuffer(
        b"".join(score_bytes), np.uint8
    )
    prefix_xor = np.bitwise_xor.accumulate(xor_deltas)
    sizes = np.diff(offsets)
    bits = prefix_xor[1:] ^ np.repeat(prefix_xor[offsets[:-1]], sizes)
    return FlattenedLists(sizes, pa.chunked_array([ids]), bits.view("<f8"))


def _deflate(text: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=-12, memLevel=6, strategy=zlib.Z_FILTERED)
    return compressor.compress(text) + compressor.flush()


def _leading_byte_mask(widths: np.ndarray) -> np.ndarray:
    """Return a flat mask that selects the first ``widths[i]`` bytes of the i-th 8-byte value."""
    return np.tri(9, 8, -1, bool).take(widths, axis=0).ravel()


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=int))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
