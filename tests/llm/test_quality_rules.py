import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from skyledger.llm.quality_rules import apply_quality_rules, fit_ngram_weights
from skyledger.llm.tasks import mark_trusted
from tests.builders import plan_of
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_noisy_text,
    documents,
    sort_rows,
    generate_clean_text,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_counts_match_brute_force():
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b ", "a\n", "é#\t", "\n", " \r\n", "a\x01 ", "1 "]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 90))))
        for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, (950, "again " * 200_000)]
    result_df = apply_quality_rules(documents(rows, "n_words", "KEPT", "score"), [0.0])
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    assert sort_rows(result_df.select("doc_id", *COUNT_COLUMNS)) == sort_rows(expected)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        *COUNT_COLUMNS,
        "score",
        "base_failed",
        "kept",
    ]
    assert not any(
        operator in plan_of(result_df) for operator in ("Python", "Arrow", "Exchange")
    )


def test_thresholds_are_inclusive():
    def generate_numeric_text(n_words):
        return " ".join(map(str, range(n_words)))

    texts = [
        None,
        generate_numeric_text(9),
        generate_numeric_text(10),
        f"{generate_numeric_text(45)} {generate_numeric_text(5)}",
        f"{generate_numeric_text(44)} {generate_numeric_text(5)}",
    ]
    result_df = apply_quality_rules(
        documents(list(enumerate(texts))), [-0.25], threshold=-0.25
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials():
    def extract_ngrams(text):
        tokens = re.findall(r"[.|]+|\w+", text)
        return [*tokens, *pairwise(tokens), tokens[-1]]

    texts = ["one two. one", "two one two", "one| two| three|"]
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_ratio = target_counts.total() / raw_counts.total()
    weights = {
        ngram: math.log((target_counts[ngram] + 1) / (count * target_ratio + 1))
        for ngram, count in raw_counts.items()
    }
    expected = [
        sum(map(weights.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]

    docs_df = documents(list(enumerate(texts)))
    fitted_weights = fit_ngram_weights(
        docs_df.selectExpr("*", "doc_id = 0 AS trusted"), pseudo_count=1
    )
    scores = [
        row.score
        for row in apply_quality_rules(docs_df, fitted_weights)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_filters_noisy_text_and_keeps_untrusted_clean_text_with_either_join_strategy(
    spark, as_if_huge
):
    docs_df = documents(
        [
            (n, generate_clean_text(n) if n < 240 else generate_noisy_text(n))
            for n in range(300)
        ]
        + [(None, None)],
        "trusted",
    )
    trusted_ids_df = spark.createDataFrame(
        [(None,), (0,), *((n,) for n in range(100))], "doc_id long"
    )
    weights = fit_ngram_weights(mark_trusted(docs_df, trusted_ids_df))
    filtered_df = apply_quality_rules(docs_df, weights).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(240)]

    shuffle_joined_df = mark_trusted(docs_df, trusted_ids_df, max_broadcast_ids=10)
    joins = set(re.findall(r"(\w+Join) \[([a-z_]+)", plan_of(shuffle_joined_df)))
    assert joins == {("BroadcastHashJoin", "block"), ("SortMergeJoin", "doc_id")}
    assert fit_ngram_weights(shuffle_joined_df) == weights


def test_weights_are_zero_without_trusted_text():
    for docs_df in (documents([]), documents([(1, generate_clean_text(1))])):
        assert not any(
            fit_ngram_weights(
                docs_df.selectExpr("*", "boolean(NULL) AS trusted"), buckets=8
            )
        )
    assert apply_quality_rules(documents([]), [0.0]).isEmpty()
