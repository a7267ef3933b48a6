"""Batch text tokenisation, with caching so that each distinct word is tokenised once."""

import re
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.llm.batches import to_binary_array, get_string_buffers

ID_TYPE = np.dtype("<u4")
_MEMORY_BYTES = 32 * 2**20
_PIECES_PER_CALL = 50
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())

_PUNCTUATION_BYTES = b".,;:!?"
_VISIBLE_ASCII_BYTES = bytes(range(0x21, 0x7F))
# UTF-8 leading bytes, excluding those that can start a whitespace character.
_WORD_START_BYTES = _VISIBLE_ASCII_BYTES + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class Encoder:
    """Encode texts as little-endian uint32 token ids, identical to tokenising each text whole.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and the
    ids of each piece are stored in a bounded cache. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_bytes(tokenizer) if _splits_at_word_ends(tokenizer) else None
        )
        self._pieces = self._ids = _EMPTY_BINARY_ARRAY

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return one binary string of token ids per text in a buffer of valid UTF-8."""
        if self._token_bytes is None:
            ids = map(self._tokenise, to_binary_array(data, offsets).tolist())
            return pa.array(
                [np.array(text_ids, ID_TYPE).tobytes() for text_ids in ids],
                pa.large_binary(),
            )
        boundaries = _find_word_boundaries(data, offsets)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_string_buffers(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces. The cache is larger, so it is the probe side."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._pieces = self._ids = _EMPTY_BINARY_ARRAY
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, misses]),
            pa.concat_arrays(
                [self._ids, self._tokenise_pieces(*get_string_buffers(misses))]
            ),
        )
        # Release the old cache arrays, as the allocator cannot reuse buffers of their size.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _tokenise_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Tokenise pieces, batching space-prefixed words since they can safely follow any piece."""
        starts = offsets[:-1]
        can_append = _is_space_before_word(data)[starts] & (np.diff(offsets) > 1)
        can_append[::_PIECES_PER_CALL] = False
        batches = to_binary_array(
            data, np.append(starts[~can_append], offsets[-1])
        ).tolist()
        ids = np.fromiter(chain.from_iterable(map(self._tokenise, batches)), ID_TYPE)
        id_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return to_binary_array(ids, id_offsets * ID_TYPE.itemsize)

    def _tokenise(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            re.search(rb"[^!-~]|[%b]" % _PUNCTUATION_BYTES, token.content.encode())
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Each token character encodes one byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _is_space_before_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are directly followed by a word-start byte."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & _is_in_byte_set(data[1:], _WORD_START_BYTES)
    return mask


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the positions where a token starts regardless of context."""
    is_boundary = _is_space_before_word(data)
    before = data[:-1]
    after = data[1:]
    is_boundary[1:-1] |= _is_in_byte_set(
        before, _VISIBLE_ASCII_BYTES
    ) & _is_in_byte_set(after, b" \n")
    is_boundary[1:-1] |= _is_in_byte_set(
        before, ascii_letters.encode()
    ) & _is_in_byte_set(after, _PUNCTUATION_BYTES)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
