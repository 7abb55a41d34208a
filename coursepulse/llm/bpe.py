"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes. Every prefix therefore has one valid last token: the one that is compatible with
the last token of the preceding prefix. Memoising that token per prefix makes encoding linear,
reuses work across words, and supports appends and edits without re-encoding the whole text.

Token ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

import math
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from coursepulse.llm.batches import map_batches
from coursepulse.llm.corpus import whole_text
from coursepulse.llm.pre_tokens import (
    ArrayFunction,
    make_batch_encoder,
    get_bytes_and_offsets,
)
from coursepulse.llm.prefixes import MAX_NODES, PrefixTrie, build_suffix_table

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_PAIRS = 2**18

Ranks = Mapping[bytes, int]


def _merge_history(ranks: Ranks, token: bytes) -> list[tuple[bytes, bytes, float]]:
    """Return (first part, last part, next merge rank) for each step of merging a token's bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    history = []
    while True:
        merges = (
            (ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        rank, i = min(merges, default=(math.inf, 0))
        history.append((parts[0], parts[-1], rank))
        if rank == math.inf:
            return history
        parts[i] += parts.pop(i + 1)


def _is_valid_token_pair(
    ranks: Ranks, history: Callable, before: bytes, token: bytes
) -> bool:
    """Check whether two tokens are the BPE encoding of their bytes; ``before`` may be empty.

    Replays both merge histories in rank order and rejects the pair if a merge across the token
    boundary would take priority.
    """
    right_history, i, j = history(token), 0, 0
    if not before:
        return right_history[-1][0] == token
    left_history = history(before)
    while True:
        (_, left_part, left_rank), (right_part, _, right_rank) = (
            left_history[i],
            right_history[j],
        )
        boundary_rank = ranks.get(left_part + right_part, math.inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if right_rank < left_rank:
            j += 1
        elif left_rank < math.inf:
            i += 1
        else:
            return right_part == token


def _make_last_token_step(ranks: Ranks) -> Callable[[bytes, list[bytes]], bytes]:
    """Build the recurrence that finds a prefix's last token from those of shorter prefixes."""
    suffixes = build_suffix_table({token: token for token in ranks})
    history = cache(partial(_merge_history, ranks))
    is_valid_pair = lru_cache(MAX_PAIRS)(partial(_is_valid_token_pair, ranks, history))

    def find_last_token(data: bytes, last_tokens: list[bytes]) -> bytes:
        end, candidates = len(last_tokens), []
        for start in range(end - 1, -1, -1):
            if (suffix := data[start:end]) not in suffixes:
                break
            if token := suffixes[suffix]:
                candidates.append(token)
        # Try the longest (most likely) first. One must be valid, so the shortest needs no check.
        for token in candidates[:0:-1]:
            if is_valid_pair(last_tokens[end - len(token)], token):
                return token
        return candidates[0]

    return find_last_token


def prefix_encoder(ranks: Ranks, max_nodes: int = MAX_NODES) -> ArrayFunction:
    """Build a per-task text encoder that caches each prefix's last token in a trie."""
    trie = PrefixTrie(b"", _make_last_token_step(ranks), max_nodes)

    def encode(pre_token: bytes) -> bytes:
        if pre_token in ranks:
            return struct.pack("<I", ranks[pre_token])
        last_tokens = trie.insert(pre_token)
        end = len(pre_token)
        reversed_ids = []
        while end:
            reversed_ids.append(ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return struct.pack(f"<{len(reversed_ids)}I", *reversed(reversed_ids))

    return make_batch_encoder(
        lambda batch: pa.array(map(encode, batch.to_numpy(False)), pa.binary())
    )


def splicer(ranks: Ranks) -> Callable[..., Iterator[bytes]]:
    """Build a per-task function that edits encoded texts and re-encodes only the affected words.

    It takes arrays of token ids, start and end character positions, and replacement strings.
    """
    encode = prefix_encoder(ranks)
    id_to_token = {rank: token for token, rank in ranks.items()}

    def apply_edit(
        ids: bytes, start: int, end: int, new_text: str
    ) -> tuple[bytes, bytes, bytes]:
        tokens = [
            id_to_token[rank] for rank in np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        ]
        data = b"".join(tokens)
        offsets = [0, *accumulate(map(len, tokens))]
        text, start = data.decode(), max(start, 0)
        start_byte, end_byte = (
            len(text[:pos].encode()) for pos in (start, max(start, end))
        )
        # A space after a visible ASCII character starts a pre-token regardless of context.
        boundaries = [
            i
            for i, (prev_token, token) in enumerate(pairwise(tokens), 1)
            if token.startswith(b" ") and b"!" <= prev_token[-1:] <= b"~"
        ]
        left = max((i for i in boundaries if offsets[i] < start_byte), default=0)
        right = min(
            (i for i in boundaries if offsets[i] > end_byte), default=len(tokens)
        )
        span = (
            data[offsets[left] : start_byte]
            + new_text.encode()
            + data[end_byte : offsets[right]]
        )
        return (
            ids[: left * TOKEN_ID_DTYPE.itemsize],
            span,
            ids[right * TOKEN_ID_DTYPE.itemsize :],
        )

    def splice(*edits: pa.Array) -> Iterator[bytes]:
        prefix_ids, spans, suffix_ids = zip(
            *map(apply_edit, *(array.to_pylist() for array in edits))
        )
        return map(
            b"".join, zip(prefix_ids, encode(pa.array(spans)).to_pylist(), suffix_ids)
        )

    return splice


def decoder(ranks: Ranks) -> ArrayFunction:
    """Build a per-task function that decodes token ids to bytes and raises on an unknown id."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
    )

    def decode(ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(ids)
        tokens = vocabulary.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id has no token")
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets // TOKEN_ID_DTYPE.itemsize, tokens),
            b"",
        )

    return decode


def _make_round_trip_fn(ranks: Ranks) -> ArrayFunction:
    encode = prefix_encoder(ranks)
    decode = decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    return round_trip


class ByteBpe:
    """BPE column functions for a vocabulary from ``read_ranks``. Token ids match tiktoken's."""

    def __init__(self, spark: SparkSession, ranks: Ranks):
        self._ranks = spark.sparkContext.broadcast(dict(ranks))

    def _starting(
        self, fn_factory: Callable[[Ranks], Callable]
    ) -> Callable[[], Callable]:
        broadcast_ranks = self._ranks
        return lambda: fn_factory(broadcast_ranks.value)

    def encode(self, text: Column) -> Column:
        """Encode the full text to ids without special tokens; null or empty text yields no ids."""
        return map_batches(self._starting(prefix_encoder), "binary", whole_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes; null decodes to empty bytes."""
        return map_batches(self._starting(decoder), "binary", coalesce(ids, lit(b"")))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode ``text`` in one UDF, returning a struct of ``ids`` and ``decoded``."""
        schema = "ids binary, decoded binary"
        return map_batches(
            self._starting(_make_round_trip_fn), schema, whole_text(text)
        )

    def splice(
        self, ids: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Replace characters ``[start, end)`` of an encoded text and return the updated token ids.

        The result equals the encoding of the edited text. Out-of-range positions are clamped to
        the text bounds, and a null position means the end of the text.
        """
        bounds = (coalesce(pos, lit(2**31 - 1)) for pos in (start, end))
        input_cols = coalesce(ids, lit(b"")), *bounds, whole_text(replacement)
        return map_batches(self._starting(splicer), "binary", *input_cols)

    def append(self, ids: Column, text: Column) -> Column:
        """Append ``text`` to an encoded text and return the updated token ids."""
        end = lit(None).cast("int")
        return self.splice(ids, end, end, text)


def encode_documents(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenise each row, returning its ``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` bytes.

    ``is_lossless`` is true if the decoded bytes match the text. Null or empty text yields no ids,
    and merges of equal rank are applied left to right. Duplicate rows and rows with a null id are
    all encoded. Other columns are ignored, and empty input produces an empty result.
    """
    encoded = ByteBpe(documents.sparkSession, ranks).round_trip(col("text"))
    return documents.select("doc_id", "text", encoded.alias("coded")).select(
        "doc_id",
        "coded.ids",
        expr(f"length(coded.ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        "coded.decoded",
        (col("coded.decoded") == whole_text().cast("binary")).alias("is_lossless"),
    )
