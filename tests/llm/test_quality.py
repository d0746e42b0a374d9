"""Tests for the quality rule ensemble: rule extraction, compilation and held-out accuracy."""

import math
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.llm.quality import (
    Condition,
    RuleEnsemble,
    drop_low_quality,
    fit_lasso,
    score_quality,
    compute_text_statistics,
    train_quality_model,
    extract_tree_rules,
)
from airledger.llm.queries import document_quality
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    assert_preserves_columns,
    documents,
    make_df,
    make_degenerate_rows,
    random_prose,
)

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0
"""


def test_extracts_one_rule_per_tree_path():
    assert [
        [condition[1:] for condition in rule]
        for rule in extract_tree_rules(TREE_DEBUG_STRING)
    ] == [
        [("<=", 9.5)],
        [("<=", 1e-4)],
        [("<=", 9.5), (">", 1e-4)],
        [(">", 9.5)],
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(2, size=(500, 8))
    sample_weights = np.full(500, 1 / 500)
    labels = features[:, 0] - features[:, 1] + rng.normal(0, 0.5, 500) > 0
    intercept, weights = fit_lasso(features, labels, sample_weights, penalty=0.03)
    residuals = sample_weights * (
        1 / (1 + np.exp(-intercept - features @ weights)) - labels
    )
    assert np.sign(weights).tolist() == [1, -1, 0, 0, 0, 0, 0, 0]
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, -0.03, 0.03], abs=1e-6
    )
    assert np.abs(residuals @ features[:, 2:]).max() < 0.03


def test_text_statistics_match_hand_computed_values(spark):
    stats = compute_text_statistics(documents(spark, [(1, "É b.\n\nÉ b.\n7 #")])).drop(
        "document"
    )
    assert_rows_equal(
        stats, [(6.0, 14 / 6, 2.0, 4 / 6, 2 / 3, 2 / 14, 1 / 14, 2 / 14, 1 / 14)]
    )


def test_distinct_word_share_is_stable_across_text_lengths(spark):
    docs = documents(spark, [(n, random_prose(Random(n), n)) for n in (300, 100_000)])
    short_stats, long_stats = (
        compute_text_statistics(docs, ["distinct_word_share"])
        .drop("document")
        .collect()
    )
    assert long_stats == pytest.approx(short_stats, abs=0.05)


def test_rules_compile_to_native_expression_that_computes_statistics_once(spark):
    many_words = Condition("n_words", ">", 20.0)
    few_symbols = Condition("symbol_share", "<=", 0.01)
    model = RuleEnsemble(-1.0, {(many_words, few_symbols): 3.0, (few_symbols,): 0.5})
    docs = documents(spark, make_degenerate_rows())
    log_odds = [-0.5] * 3 + [2.5] * 5 + [-0.5, -1.0, -0.5]
    expected = [
        (row[0], 1 / (1 + math.exp(-logit)))
        for row, logit in zip(make_degenerate_rows(), log_odds)
    ]
    assert_rows_equal(
        score_quality(docs, model).select("document.doc_id", "score"), expected
    )

    filtered = drop_low_quality(docs, model)
    plan = get_physical_plan(filtered)
    assert (
        plan.count("regexp_replace") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
    assert_rows_equal(filtered.select("doc_id", "text"), make_degenerate_rows()[3:8])
    assert_preserves_columns(filtered, docs)


def test_sparse_model_filters_low_quality_text_despite_noisy_labels(spark):
    rng = Random(1)
    transforms = [str, str.upper, str, lambda text: text.replace(" ", " ### ")]
    rows = [
        (n, transforms[n % 4](random_prose(rng, rng.randrange(30, 200))))
        for n in range(400)
    ]
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, None),
        (4, 7),
    ]
    docs = documents(spark, [*rows, rows[0], *make_degenerate_rows()])
    labels = make_df(spark, "labels", labels)
    model = train_quality_model(docs, labels, max_examples=250, penalty=0.02)
    assert len(model.weights) <= 40
    filtered = drop_low_quality(documents(spark, rows[300:]), model)
    assert_rows_equal(filtered.select("doc_id"), zip(range(300, 400, 2)))


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0), (3, 1)], 0)]
)
def test_handles_empty_or_single_class_training_data(spark, labels, kept):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, make_df(spark, "labels", labels))
    assert drop_low_quality(docs, model).count() == kept


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    scored = document_quality(spark, sample_dir).toPandas()
    rows = scored[scored.held_out].merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.95
