import pytest

import corpus_pipeline
from skyledger.llm.queries import PIECE_MODEL, get_tokenizer_path
from skyledger.llm.segmentation import decode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_noisy_text,
    documents,
    sort_rows,
    generate_clean_text,
)

BENCHMARK_QUESTION = generate_clean_text(800, 25)
# The credential is fake.
TEXT_WITH_SECRET = f'{generate_clean_text(801)} password = "made-up-for-this-test"'
CONFLICTING_COLUMNS = (
    "document",
    "kept",
    "score",
    "n_words",
    "n_hit",
    "spans",
    "secrets",
    "trusted",
    "fingerprint",
    "rank",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, generate_clean_text(n)) for n in range(100)] + [
        (100 + n, generate_noisy_text(n)) for n in range(20)
    ]
    rows += [
        (200, generate_clean_text(5).replace(" ", "\n", 1)),
        (201, f"{generate_clean_text(802)} {BENCHMARK_QUESTION.title()}"),
        (202, TEXT_WITH_SECRET),
        (203, None),
    ]
    documents(rows).selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(path / "documents.parquet")
    )
    spark.range(50).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(path / "labels.parquet")
    )
    documents([(1, BENCHMARK_QUESTION)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    result_df = decode(
        corpus_pipeline.run(spark, folder), get_tokenizer_path(PIECE_MODEL)
    )
    expected = [
        *((n, generate_clean_text(n)) for n in range(100)),
        (202, TEXT_WITH_SECRET.replace("made-up-for-this-test", "[SECRET]")),
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in expected]
    assert sort_rows(result_df.select("doc_id", "decoded", "n_chars")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("number", "rows_left"), [(0, 5), (1, 7), (2, 11), (3, 11)])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, number, rows_left
):
    docs_df = documents(EDGE_CASE_ROWS, *CONFLICTING_COLUMNS)
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, folder)
    rows = sort_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert len(rows) == rows_left and set(rows) <= set(sort_rows(docs_df))


def test_encode_stage_is_lossless_for_edge_case_rows(spark, folder):
    encoded_df = corpus_pipeline.encode(
        spark, documents(EDGE_CASE_ROWS, "ids", *CONFLICTING_COLUMNS), folder
    )
    assert encoded_df.filter("lossless").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, documents([]), folder).isEmpty()
