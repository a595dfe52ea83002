import pytest
from pyspark.sql import functions as F

from skyledger.llm.tasks import _split_by_bloom_filter, mark_trusted
from tests.builders import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


@pytest.mark.parametrize("max_broadcast_ids", [1000, 8, 1])
def test_mark_trusted_is_independent_of_broadcast_threshold(max_broadcast_ids):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)] + EDGE_CASE_ROWS
    trusted_ids = [*range(0, 300, 7), 7, None, 901, 905, 5000]
    trusted_ids_df = documents([(doc_id, None) for doc_id in trusted_ids]).select(
        F.col("doc_id").cast("int")
    )
    expected = [
        (doc_id, text, doc_id is not None and doc_id in trusted_ids)
        for doc_id, text in rows
    ]
    assert sort_rows(
        mark_trusted(documents(rows, "block"), trusted_ids_df, max_broadcast_ids)
    ) == sort_rows(expected)


def test_bloom_filter_has_few_false_positives_and_does_not_shuffle_non_candidates(
    spark,
):
    docs_df = spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text")
    candidates_df, non_candidates_df = _split_by_bloom_filter(
        docs_df, docs_df.filter("doc_id < 10000"), blocks=1000
    )
    assert 10_000 <= candidates_df.count() < 10_000 + 0.07 * 90_000
    assert "hashpartitioning" not in plan_of(non_candidates_df)
