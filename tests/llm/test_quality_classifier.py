import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.quality_classifier import (
    estimate_best_bin_prior,
    fit_quality_model,
    non_negative_risk,
    score_quality,
    with_features,
)
from skyledger.llm.text_features import extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_noisy_text,
    documents,
    generate_clean_text,
)


@pytest.mark.parametrize("good", [300, 500])
def test_estimates_prior_and_classifies_unlabelled_documents_without_negative_labels(
    good,
):
    rows = [
        (n, generate_clean_text(n, 60 + n % 90) if n < good else generate_noisy_text(n))
        for n in range(600)
    ]
    examples_df = with_features(
        documents(rows).selectExpr("*", "doc_id < 150 AS trusted")
    )
    model = fit_quality_model(examples_df)
    assert model.prior == pytest.approx(good / 600, abs=0.06)
    unlabelled_rows = score_quality(examples_df, model).filter("NOT trusted").collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id < good) for row in unlabelled_rows])
        > 0.98
    )


def test_negative_class_risk_is_clamped_at_zero():
    risk = non_negative_risk(prior=0.8)
    assert risk(0.9, 0.75) == pytest.approx((0.08 + 0.03, -1.6, 1.0))
    assert risk(0.9, 0.5) == pytest.approx((0.08, -0.8, 0.0))


def test_prior_is_estimated_from_positive_only_bins():
    positive_counts = np.array([0, 100, 400, 500])
    negative_counts = np.array([700, 300, 0, 0])
    assert estimate_best_bin_prior(
        100 * positive_counts, 60 * positive_counts + 40 * negative_counts
    ) == pytest.approx(0.6)


def test_features_use_full_text_and_are_independent_of_batch():
    texts = [
        "a b a b",
        "a b a b",
        "",
        "b",
        generate_clean_text(1, 5000),
        generate_clean_text(1, 5000) + " $",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    assert not batch_features[2].any() and not np.array_equal(
        batch_features[4], batch_features[5]
    )


@pytest.mark.parametrize("trusted", ["doc_id = 904", "boolean(NULL)"])
def test_scores_edge_case_rows_with_one_or_zero_trusted_rows(trusted):
    examples_df = with_features(
        documents(EDGE_CASE_ROWS, "features", "score").selectExpr(
            "*", f"{trusted} AS trusted"
        )
    )
    scored_rows = score_quality(
        examples_df, fit_quality_model(examples_df, steps=2)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[901] == scores[902]
    assert (set(scores.values()) == {0.5}) == ("NULL" in trusted)


def test_empty_input_returns_no_scores():
    examples_df = with_features(documents([]).selectExpr("*", "true AS trusted"))
    assert score_quality(examples_df, fit_quality_model(examples_df)).isEmpty()
