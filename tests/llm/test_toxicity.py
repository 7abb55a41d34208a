"""Test the factorization machine's scores, gradients, accuracy and gain over a linear baseline."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from coursepulse.llm.corpus import read_corpus_table
from coursepulse.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    sigmoid,
)
from coursepulse.llm.queries import toxicity_scores
from coursepulse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    physical_plan,
    prose,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic bigint"


def make_paired_corpus(spark, seed, num_docs, plain_weight=3):
    """Build labelled synthetic documents where each of two insults is toxic only with its target group."""
    rng = random.Random(seed)
    doc_rows, label_rows = [], []
    for doc_id in range(num_docs):
        insult, group = rng.choice(
            [(0, 0), (1, 1), (0, 1), (1, 0), *[(2, 2)] * plain_weight]
        )
        words = ["zorbish", "quaggy", ""][insult], ["xenari", "yolmen", ""][group]
        doc_rows.append(
            (doc_id, f"{prose(rng, 9)} {words[0]} {prose(rng, 9)} {words[1]}")
        )
        label_rows.append((doc_id, int(insult == group != 2)))
    return documents(spark, doc_rows), make_df(spark, LABEL_SCHEMA, label_rows)


def accuracy(scores_df, labels_df):
    return (
        scores_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_paired_corpus(spark, 1, 1500))


def test_scores_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    dense = rng.random((5, 6)) * (rng.random((5, 6)) < 0.6)
    features = SparseRows(5, *np.nonzero(dense), dense[dense != 0])
    labels = np.array([0, 1, 1, 0, 1])
    fm = FactorizationMachine(0.3, rng.normal(size=(4, 6)))

    def compute_scores_and_loss(parameters):
        weights, factors = parameters[0], parameters[1:].T
        interactions = sum(
            factors[i] @ factors[j] * dense[:, i] * dense[:, j]
            for i, j in combinations(range(6), 2)
        )
        scores = sigmoid(0.3 + dense @ weights + interactions)
        return scores, -np.log(np.where(labels, scores, 1 - scores)).mean()

    scores, base_loss = compute_scores_and_loss(fm.parameters)
    assert fm.probabilities(features) == pytest.approx(scores)
    perturbations = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_gradients = [
        (compute_scores_and_loss(fm.parameters + delta)[1] - base_loss) / 1e-6
        for delta in perturbations
    ]
    assert fm.gradients(features, labels)[1].ravel() == pytest.approx(
        numerical_gradients, abs=1e-4
    )


def test_learns_interactions_that_a_linear_model_misses(spark, model):
    test_df, test_labels_df = make_paired_corpus(spark, 2, 500)
    linear_model = fit_toxicity(
        *make_paired_corpus(spark, 1, 1500), training=TrainingConfig(rank=0)
    )
    assert accuracy(score_toxicity(test_df, model), test_labels_df) > 0.99
    assert accuracy(score_toxicity(test_df, linear_model), test_labels_df) < 0.9


def test_learns_interactions_without_main_effects(spark):
    test_df, test_labels_df = make_paired_corpus(spark, 2, 500, plain_weight=0)
    model = fit_toxicity(*make_paired_corpus(spark, 1, 1000, plain_weight=0))
    assert accuracy(score_toxicity(test_df, model), test_labels_df) > 0.99


def test_more_pair_candidates_find_interactions_between_less_frequent_terms(spark):
    footer = "".join(f" f{i}" for i in range(400))
    train_df, train_labels_df = make_paired_corpus(spark, 1, 1000, plain_weight=0)
    test_df, test_labels_df = make_paired_corpus(spark, 2, 500, plain_weight=0)
    with_footer = {"text": concat("text", lit(footer))}
    model = fit_toxicity(
        train_df.withColumns(with_footer), train_labels_df, pair_candidates=1400
    )
    assert (
        accuracy(
            score_toxicity(test_df.withColumns(with_footer), model), test_labels_df
        )
        > 0.99
    )


def test_sampled_training_is_independent_of_partitioning_and_duplicates(spark):
    docs_df, labels_df = make_paired_corpus(spark, 1, 600)
    baseline_model = fit_toxicity(docs_df, labels_df, max_texts=300)
    repartitioned_model = fit_toxicity(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df), max_texts=300
    )
    assert np.array_equal(
        baseline_model.machine.parameters, repartitioned_model.machine.parameters
    )


def test_training_data_is_downsampled_to_about_max_entries(spark):
    mock_training = Mock()
    fit_toxicity(
        *make_paired_corpus(spark, 1, 1500), max_entries=1000, training=mock_training
    )
    features, labels, _ = mock_training.fit.call_args.args
    assert 800 < len(features.value) < 1200 and features.size == len(labels) < 500


def test_recall_and_precision_on_held_out_sample(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = row_multiset(held_out_df, "toxic", "predicted")
    # Cross-validated recall is 0.95, but varies by 0.05 with only about 100 toxic documents.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    non_toxic_rows = [*EDGE_CASE_ROWS, (1, prose(random.Random(0), 100_000))]
    docs_df = documents(
        spark,
        [*non_toxic_rows, (None, "Zorbish XENARI!"), (2, "quaggy yolmen " * 50_000)],
    )
    scores_df = score_toxicity(docs_df, model)
    assert [0 <= row.score <= 1 for row in scores_df.collect()] == [True] * (
        len(non_toxic_rows) + 2
    )
    filtered_df = drop_toxic(docs_df, model)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert row_multiset(filtered_df) == row_multiset(documents(spark, non_toxic_rows))


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (901, None), (904, 0), (904, 1), (902, 0)]]
)
def test_drops_no_rows_when_labels_are_uninformative(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    trivial_model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert drop_toxic(docs_df, trivial_model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), trivial_model).count() == 0
