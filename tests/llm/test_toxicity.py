"""Tests for the toxicity classifier. The toxic words and phrases are synthetic."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from bayledger.llm import queries
from bayledger.llm.toxicity import (
    FeatureConfig,
    FtrlOptimizer,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)


def make_labels_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on a toxic unigram, plus a toxic bigram and skip-gram whose individual words are benign."""
    rng = random.Random(3)
    toxic_phrases = ["grobnitz", "soggy turnip", "utter {} walrus"]
    benign_phrases = [
        "turnip soggy",
        "walrus {} utter",
        "soggy {} utter",
        "turnip walrus",
        "{}",
        "{}",
    ]
    phrases = rng.choices(toxic_phrases + benign_phrases, k=1500)
    texts = [
        f"{random_text(rng, 15)} {p.format(random_text(rng, 1))} {random_text(rng, 15)}"
        for p in phrases
    ]
    labels = [(i, int(phrase in toxic_phrases)) for i, phrase in enumerate(phrases)]
    edge_case_labels = [labels[0], (1, None), (None, 1), (10**9, 1), (len(texts), 0)]
    docs = documents(spark, [*texts, None])
    return fit_toxicity_model(
        docs, make_labels_df(spark, labels + edge_case_labels), shard_bytes=200_000
    )


def test_ftrl_optimizer_matches_published_update_rule():
    rng = np.random.default_rng(0)
    examples = [rng.choice(12, 4, replace=False) for _ in range(60)]
    labels = np.array([float(0 in example) for example in examples])
    optimizer = FtrlOptimizer(alpha=0.7, beta=1, l1=3, l2=0.5, epochs=1)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        l1 = 0 if i == 12 else optimizer.l1
        denominator = (
            optimizer.beta + math.sqrt(n[i])
        ) / optimizer.alpha + optimizer.l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    for row in np.random.default_rng(0).permutation(60):
        weights = {i: compute_weight(i) for i in [*examples[row], 12]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[row]
        for i, weight in weights.items():
            z[i] += (
                gradient
                - weight * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.7
            )
            n[i] += gradient**2

    state = np.zeros((2, 13))
    l1 = np.array([optimizer.l1] * 12 + [0])
    for row in np.random.default_rng(0).permutation(60):
        features = [*examples[row], 12]
        state[:, features] = optimizer.step(
            *state[:, features], l1[features], labels[row]
        )[:2]
    weights = optimizer.weights(*state, l1)
    np.testing.assert_allclose(weights, [compute_weight(i) for i in range(13)])
    assert weights[0] > 0 and (weights == 0).sum() >= 8


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts = [
        "GROBNITZ!",
        "a soggy turnip",
        "utter old walrus",
        "turnip, soggy",
        "utter walrus",
    ]
    scores = score_toxicity(documents(spark, texts), model)
    assert [row[1] for row in collect_sorted_rows(scores, "doc_id", "predicted")] == [
        1,
        1,
        1,
        0,
        0,
    ]
    assert len(model.weights) < 100
    assert "Exchange" not in get_executed_plan(scores)


def test_feature_overlap_between_texts_matches_reference():
    def extract_reference_features(words: list[str]) -> set:
        pairs = {(gap, a, b) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])}
        prefixes = {
            (word[:size], len(word) > size) for word in words for size in range(4, 8)
        }
        return {*words} | pairs | prefixes

    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(25)]
    texts = [rng.choices(vocabulary, k=rng.randrange(20)) for _ in range(40)]

    row_indices, features = FeatureConfig().of(
        pa.array([", ".join(words).upper() for words in texts])
    )

    for i, j in product(range(len(texts)), repeat=2):
        expected_overlap = extract_reference_features(
            texts[i]
        ) & extract_reference_features(texts[j])
        assert len(
            np.intersect1d(features[row_indices == i], features[row_indices == j])
        ) == len(expected_overlap)


def test_score_is_sigmoid_of_intercept_plus_feature_weights(spark, model):
    rng = random.Random(6)
    words = "grobnitz soggy turnip utter walrus w1".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(8))) for _ in range(100)]

    def compute_reference_score(text: str) -> float:
        features = set(FeatureConfig().of(pa.array([text]))[1])
        return 1 / (
            1
            + math.exp(
                -model.intercept - sum(model.weights.get(f, 0) for f in features)
            )
        )

    actual = collect_sorted_rows(score_toxicity(documents(spark, texts), model))
    assert [score for _, score, _ in actual] == pytest.approx(
        [*map(compute_reference_score, texts)]
    )


def test_learns_term_too_rare_for_any_single_shard(spark):
    rng = random.Random(7)
    texts = [random_text(rng, 3, 10**6) + " grobnitz" * (i < 24) for i in range(1200)]
    labels = make_labels_df(spark, [(i, int(i < 24)) for i in range(1200)])

    model = fit_toxicity_model(documents(spark, texts), labels, shard_bytes=9000)

    scores = score_toxicity(documents(spark, ["grobnitz", "turnip"]), model)
    assert collect_sorted_rows(scores, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_scores_very_long_text_without_truncation(spark, model):
    long_text = random_text(random.Random(4), 300_000)
    scores = score_toxicity(
        documents(spark, [long_text, f"{long_text} grobnitz"]), model
    )
    assert collect_sorted_rows(scores, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_edge_case_rows_get_intercept_only_score(spark, model):
    docs = documents(
        spark, EDGE_CASE_TEXTS, ids=[None] + [1] * (len(EDGE_CASE_TEXTS) - 1)
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == [pytest.approx(1 / (1 + math.exp(-model.intercept)))] * len(
        EDGE_CASE_TEXTS
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["grobnitz"]), model)
    ) == [(0, 0, 0)]


def test_trains_on_null_and_empty_texts(spark):
    docs = documents(spark, [None, ""])
    model = fit_toxicity_model(docs, make_labels_df(spark, [(0, 1), (1, 1)]))
    assert collect_sorted_rows(score_toxicity(docs, model), "predicted") == [(1,), (1,)]


def test_sharded_training_handles_skewed_doc_id(spark):
    texts = ["grobnitz"] * 300 + ["turnip"] * 600
    ids = [0] * 300 + list(range(1, 601))
    labels = make_labels_df(spark, [(i, int(i == 0)) for i in range(601)])

    model = fit_toxicity_model(documents(spark, texts, ids), labels, shard_bytes=8000)

    scores = score_toxicity(documents(spark, ["grobnitz", "turnip"]), model)
    assert collect_sorted_rows(scores, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_accuracy_and_recall_on_held_out_sample_documents(spark, data_dir):
    labels = queries.read(spark, data_dir, "labels").toPandas()
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(labels)
    assert len(scores) == queries.read(spark, data_dir, "documents").count()
    assert (held_out.predicted == held_out.toxic).mean() > 0.92
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.5
