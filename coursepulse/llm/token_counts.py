"""Count the tokens of each document under a unigram language model (Kudo, ACL 2018).

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes the forward score once per node, and stores the token
count at the terminal node. Documents are not shuffled, and token sequences are never materialized.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from coursepulse.llm.batches import map_batches
from coursepulse.llm.corpus import whole_text
from coursepulse.llm.pre_tokens import PreTokenCache, split_before_spaces
from coursepulse.llm.prefixes import MAX_NODES, PrefixTrie, build_suffix_table

# Log-probability penalty per byte of an out-of-vocabulary character, relative to the rarest piece.
FALLBACK_PENALTY = 10.0
# A forward score packs the fixed-point cost (high bits) and token count (low bits) into one integer.
# This keeps sums exact and breaks ties in favour of the segmentation with fewer tokens.
UNITS_PER_NAT = 2**20
COUNT_BITS = 32
TERMINAL_TYPE = pa.struct({"cost": pa.int64(), "tokens": pa.int64()})


def _step(log_probability: float) -> int:
    return round(-log_probability * UNITS_PER_NAT) << COUNT_BITS | 1


def _make_viterbi_step(
    scores: Mapping[str, float],
) -> Callable[[bytes, list[int]], int]:
    """Build the Viterbi recurrence, which computes a prefix's best score from shorter prefixes."""
    fallback_cost = _step(min(scores.values(), default=0.0) - FALLBACK_PENALTY)
    piece_costs = {piece.encode(): _step(score) for piece, score in scores.items()}
    costs = build_suffix_table(
        {bytes([byte]): fallback_cost for byte in range(256)} | piece_costs
    )

    def forward(word: bytes, prefix_scores: list[int]) -> int:
        end = len(prefix_scores)
        best_score = prefix_scores[-1] + costs[word[end - 1 : end]]
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in costs:
                break
            if (cost := costs[piece]) and (
                score := prefix_scores[start] + cost
            ) < best_score:
                best_score = score
        return best_score

    return forward


def make_unigram_counter(
    scores: Mapping[str, float], max_nodes: int = MAX_NODES
) -> Callable[[pa.Array], Iterator[tuple[int, int, float]]]:
    """Build a per-task function mapping texts to (pre-token count, token count, best log-prob)."""
    trie = PrefixTrie(0, _make_viterbi_step(scores), max_nodes)

    def score_pre_token(pre_token: bytes) -> tuple[int, int]:
        return divmod(trie.insert(pre_token)[-1], 1 << COUNT_BITS)

    cache = PreTokenCache(
        lambda misses: pa.array(
            map(score_pre_token, misses.to_numpy(False)), TERMINAL_TYPE
        )
    )

    def count_batch(texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        results = cache(split_before_spaces(texts))
        offsets = results.offsets.to_numpy()
        costs, token_counts = (
            np.diff(np.append(0, field).cumsum()[offsets])
            for field in results.values.flatten()
        )
        return zip(np.diff(offsets), token_counts, -costs / UNITS_PER_NAT)

    return count_batch


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability``.

    ``scores`` maps each piece to its log-probability, as returned by ``read_piece_scores``. As in
    SentencePiece, a space is prepended to the text, a pre-token is a word with its leading spaces,
    and out-of-vocabulary characters fall back to one token per byte. Text is not normalised. Ties
    favour fewer tokens, and null or empty text produces zeros. Duplicate rows and rows with a null
    id are preserved. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_scores = documents.sparkSession.sparkContext.broadcast(dict(scores))
    text = replace(whole_text(), lit("▁"), lit(" "))
    counts = map_batches(
        lambda: make_unigram_counter(broadcast_scores.value),
        "n_pre_tokens bigint, n_tokens bigint, log_probability double",
        concat(when(col("text") != "", " ").otherwise(""), text),
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
