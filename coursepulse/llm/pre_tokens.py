"""Split a batch of texts into pre-tokens and cache a computed value per distinct pre-token.

Both steps are vectorised over Arrow arrays, so Python only handles the distinct pre-tokens.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# The regex that byte-level BPE uses to split text into pre-tokens, which are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
UNSEEN, BLANK, LETTER, DIGIT, SIGN = range(5)
SPACE = ord(" ")
MAX_CACHE_BYTES = 8 * 2**20

ArrayFunction = Callable[[pa.Array], pa.Array]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> pa.LargeListArray:
    """Split each text at the byte offsets in ``starts`` without copying the data."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), parts)


def split_before_spaces(texts: pa.Array) -> pa.LargeListArray:
    """Split each text before every run of spaces."""
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.append(data == SPACE, False)
    is_start[1:] &= data != SPACE
    is_start[offsets] = True
    return _split_at_offsets(data, offsets, np.flatnonzero(is_start[:-1]))


class PatternSplitter:
    """Splits texts into ``SPLIT_PATTERN`` matches by comparing adjacent characters.

    Each character is classified once using tiktoken, so both use the same Unicode version.
    """

    def __init__(self) -> None:
        ranks = {bytes([byte]): byte for byte in range(256)}
        self._matchers = {
            kind: tiktoken.Encoding(
                "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for kind, pattern in ((BLANK, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}"))
        }
        self._known = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known[code_points]
        cache_misses = np.flatnonzero(classes == UNSEEN)
        for code_point in np.unique(code_points[cache_misses]):
            kinds = (
                kind
                for kind, bpe in self._matchers.items()
                if bpe.encode_ordinary(chr(code_point))
            )
            self._known[code_point] = next(kinds, SIGN)
        classes[cache_misses] = self._known[code_points[cache_misses]]
        return classes

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        data, offsets = get_bytes_and_offsets(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
        classes = self._classes(code_points)
        is_start = is_text_boundary.copy()
        # A run of one character class forms a pre-token, including a single leading space.
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE)
        # The last whitespace character before non-whitespace starts a new pre-token.
        is_start[:-2] |= (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_text_boundary[1:-1]
        )
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in CONTRACTIONS:
            ends = apostrophes + 1
            for letter in contraction:
                ends = ends[~is_text_boundary[ends]]
                ends = ends[code_points[ends] == ord(letter)] + 1
            is_start[ends - len(contraction)], is_start[ends] = False, True
        return _split_at_offsets(
            data, offsets, char_offsets[np.flatnonzero(is_start[:-1])]
        )


class PreTokenCache:
    """Maps pre-tokens to cached values, calling ``compute`` on an array of the cache misses.

    The cache is cleared once the stored pre-tokens exceed ``max_bytes``.
    """

    def __init__(self, compute: ArrayFunction, max_bytes: int = MAX_CACHE_BYTES):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._values = self._compute(self._known)

    def __call__(self, pre_tokens: pa.LargeListArray) -> pa.LargeListArray:
        if self._known.nbytes > self._max_bytes:
            self._forget()
        encoded = pre_tokens.values.dictionary_encode()
        # Look the cached keys up in the smaller batch dictionary, whose hash table fits in CPU cache.
        batch_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        new_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_keys))
        self._known = pa.concat_arrays([self._known, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        values = self._values.take(cache_indices).take(encoded.indices)
        return pa.LargeListArray.from_arrays(pre_tokens.offsets, values)


def make_batch_encoder(encode_pre_tokens: ArrayFunction) -> ArrayFunction:
    """Wrap a pre-token encoder in a function that encodes whole texts to packed token ids."""
    splitter = PatternSplitter()
    cache = PreTokenCache(encode_pre_tokens)
    return lambda texts: pc.binary_join(cache(splitter(texts)), b"")
