"""Score texts for toxicity with a factorization machine over hashed terms.

The model weights pairwise term interactions, so it can learn that an insult combined with a mention
of a group is toxic even when neither is toxic alone. Spark hashes the terms and selects those that
predict the label, individually or in pairs. The model is fitted on a bounded sample and scores all
texts in one pass without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    substring,
    transform,
    xxhash64,
)

from coursepulse.llm.batches import use_small_batches
from coursepulse.llm.corpus import sample_by_hash, terms, whole_text
from coursepulse.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from coursepulse.llm.spans import let
from coursepulse.operators.reuse import cached, prepare_lookup_for_join

STEM_LENGTHS = (4, 6)
# G-test critical value for independence between a term and the label at p = 0.005.
TERM_SIGNIFICANCE_THRESHOLD = 7.9
# The remaining terms are tested in pairs, with a stricter threshold for multiple comparisons.
PAIR_SIGNIFICANCE_THRESHOLD = 30
# Counts are scaled to rates per TYPICAL_TERMS terms; the padding smooths them for very short texts.
TYPICAL_TERMS, PADDING_TERMS = 900, 150

Counts = TypeVar("Counts", Column, np.ndarray)


def hash_terms(text: Column) -> Column:
    """Return 32-bit hashes of each word and its prefixes, which act as stems for inflected forms."""

    def hash_stems(words: Column, length: int) -> Column:
        return transform(
            words, lambda word: F.hash(substring(word, 1, length), lit(length))
        )

    def hash_words_and_stems(words: Column) -> Column:
        word_hashes = transform(words, lambda word: F.hash(word))
        return concat(
            word_hashes, *(hash_stems(words, length) for length in STEM_LENGTHS)
        )

    return let(terms(whole_text(text)), hash_words_and_stems)


def _extract_features(hashes: pa.ListArray, vocabulary: np.ndarray) -> SparseRows:
    """Compute each text's length-normalised, log-scaled frequencies of the ``vocabulary`` terms."""
    features = (
        pc.index_in(hashes.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    lengths = pc.list_value_length(hashes).to_numpy()
    matched_indices = np.flatnonzero(features >= 0)
    rows = np.searchsorted(np.cumsum(lengths), matched_indices, side="right")
    packed_keys, counts = np.unique(
        rows << 32 | features[matched_indices], return_counts=True
    )
    rates = counts * TYPICAL_TERMS / (lengths[packed_keys >> 32] + PADDING_TERMS)
    return SparseRows(
        len(hashes), packed_keys >> 32, packed_keys & 0xFFFFFFFF, np.log1p(rates)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable factorization machine with its vocabulary of term hashes."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the full text's toxicity probability; null or empty text uses only the bias."""

        @arrow_udf("double")
        def predict_toxicity(hashes: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(_extract_features(hashes, self.vocabulary))
            )

        return predict_toxicity(hash_terms(text))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct labelled texts, with ``hashes`` and mean label ``toxic``."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(expr("avg(int(toxic)) AS toxic"))
    texts = documents.select("doc_id", "text", xxhash64(whole_text()).alias("draw"))
    return (
        sample_by_hash(
            texts.join(prepare_lookup_for_join(mean_labels), "doc_id"), max_texts
        )
        .groupBy("draw", whole_text().alias("text"))
        .agg(avg("toxic").alias("toxic"))
        .select("draw", "toxic", hash_terms(col("text")).alias("hashes"))
    )


def _g_statistic(
    n_texts: Counts,
    n_toxic: Counts,
    total_texts: Counts,
    total_toxic: Counts,
    log: Callable,
) -> Counts:
    """Compute the G-test statistic between the label and membership in a subset of ``n_texts``."""
    n_clean = n_texts - n_toxic
    total_clean = total_texts - total_toxic
    cells = (
        n_toxic,
        n_clean,
        total_toxic - n_toxic,
        total_clean - n_clean,
        total_texts,
    )
    margins = (n_texts, total_texts - n_texts, total_toxic, total_clean)
    cell_sum, margin_sum = (
        sum(n * log(n + 1e-6) for n in counts) for counts in (cells, margins)
    )
    return 2 * (cell_sum - margin_sum)


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, pair_candidates: int
) -> list[dict[int, float]]:
    """Select the most significant terms and the most frequent non-significant terms.

    Each group is returned as a mapping from term to relative document frequency.
    """
    total, total_toxic = examples.agg(
        count("*"), expr("coalesce(sum(toxic), 0)")
    ).first()
    g = _g_statistic(col("texts"), col("toxic"), lit(total), lit(total_toxic), F.log)
    term_stats = (
        examples.select("toxic", explode(array_distinct("hashes")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        .select("term", "texts", g.alias("g"))
    )
    with cached(term_stats):
        significant = term_stats.filter(
            col("g") >= TERM_SIGNIFICANCE_THRESHOLD
        ).orderBy(desc("g"), "term")
        frequent = term_stats.filter(col("g") < TERM_SIGNIFICANCE_THRESHOLD).orderBy(
            desc("texts"), "term"
        )
        selected = significant.take(max_terms), frequent.take(pair_candidates)
    return [{row.term: row.texts / total for row in rows} for rows in selected]


def _select_interaction_terms(
    examples: DataFrame, candidates: list[int], max_texts: int, max_terms: int
) -> list[int]:
    """Select the ``candidates`` that predict the label only when paired with another candidate."""
    rows, labels = _collect_training_data(
        sample_by_hash(examples, max_texts), np.array(candidates, np.int32)
    )
    presence = np.zeros((rows.size, len(candidates)))
    presence[rows.row, rows.feature] = 1
    g = _g_statistic(
        presence.T @ presence,
        presence.T * labels @ presence,
        rows.size,
        labels.sum(),
        np.log,
    )
    max_g = g.max(axis=0, initial=0)
    top_indices = np.argsort(-max_g, kind="stable")[:max_terms]
    return [
        candidates[i] for i in top_indices if max_g[i] >= PAIR_SIGNIFICANCE_THRESHOLD
    ]


def _collect_training_data(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver, in pseudorandom order by the ``draw`` hash."""

    @arrow_udf("struct<feature: array<int>, value: array<float>>")
    def vectorize(hashes: pa.Array) -> pa.Array:
        rows = _extract_features(hashes, vocabulary)
        offsets = np.searchsorted(rows.row, np.arange(rows.size + 1)).astype(np.int32)
        columns = (rows.feature.astype(np.int32), rows.value.astype(np.float32))
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["feature", "value"])

    vectorized = examples.withColumn("entries", vectorize("hashes"))
    table = vectorized.select("draw", "toxic", "entries.*").toArrow().sort_by("draw")
    row = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["feature"]).to_numpy()
    )
    feature, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("feature", "value")
    )
    return SparseRows(len(table), row, feature, value), table["toxic"].to_numpy()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 30_000,
    max_terms: int = 4096,
    max_entries: int = 8_000_000,
    training: TrainingConfig = TrainingConfig(),
    pair_candidates: int = 1024,
    pair_sample_size: int = 4000,
    max_interaction_terms: int = 64,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Up to ``max_texts`` distinct texts are sampled by hash. The vocabulary has at most ``max_terms``
    individually predictive terms and ``max_interaction_terms`` that are predictive only in pairs.
    If the feature matrix would exceed ``max_entries`` non-zero entries, the texts are downsampled
    to about that many entries.

    The interaction search tests the ``pair_candidates`` most frequent non-significant hashes on
    ``pair_sample_size`` of the sampled texts. Rarer terms that are not predictive alone are
    excluded unless these limits are raised. The search allocates dense candidate-by-candidate and
    text-by-candidate matrices.

    Texts are deduplicated, conflicting labels are averaged, and null or unmatched labels are
    ignored. With no labels, the model rejects nothing.
    """
    use_small_batches(documents.sparkSession)
    with cached(_sample_training_examples(documents, labels, max_texts)) as examples:
        doc_freqs, candidates = _select_candidate_terms(
            examples, max_terms, pair_candidates
        )
        interaction_terms = _select_interaction_terms(
            examples, list(candidates), pair_sample_size, max_interaction_terms
        )
        doc_freqs |= {term: candidates[term] for term in interaction_terms}
        vocabulary = np.array(list(doc_freqs), np.int32)
        sample_limit = int(max_entries / max(sum(doc_freqs.values()), 1))
        sample = (
            examples
            if sample_limit >= max_texts
            else sample_by_hash(examples, sample_limit)
        )
        rows, targets = _collect_training_data(sample, vocabulary)
    return ToxicityModel(vocabulary, training.fit(rows, targets, len(vocabulary)))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if score >= ``threshold``).

    Text is never truncated, and null text is treated as empty. Duplicate rows and rows with a null
    id are preserved. Other columns are ignored, and empty input produces no rows.
    """
    scores = documents.select("doc_id", model.score(col("text")).alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score(col("text")) < threshold)
