"""Validate the corpus queries on generated tables using brute-force references, round trips or held-out labels."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import queries, queries_sql
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.brute_force import digest


@pytest.fixture(scope="module")
def read(medium_tables):
    def read_rows(table_name, *columns):
        return list(
            zip(
                *pq.read_table(f"{medium_tables}/{table_name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="module")
def texts(read):
    return dict(sorted(read("documents", "doc_id", "text")))


@pytest.fixture
def run(spark, medium_tables):
    def run_query(query, schema_prefix):
        result_df = query(spark, medium_tables)
        assert ", ".join(
            f"{name} {dtype}" for name, dtype in result_df.dtypes
        ).startswith(schema_prefix)
        return sorted(map(tuple, result_df.collect()))

    return run_query


@pytest.mark.parametrize("name", ["benchmark_contamination", "repeated_passages"])
def test_query_matches_reference_sql(spark, small_tables, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_tables}/{table}.parquet").create(table)
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_tables).toArrow(), expected)


def test_benchmark_contamination(run, read, texts):
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    contamination = brute_force.compute_contamination(
        texts.values(), read("benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(",".join(ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, ids) in zip(texts, contamination)
    ]
    assert run(queries.benchmark_contamination, schema) == expected


def test_simhash_groups(run, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        run(
            queries.simhash_groups,
            "doc_id bigint, fingerprint string, component_id bigint",
        )
        == expected
    )


def test_secret_findings(run, texts):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row, (doc_id, text) in zip(
        run(queries.secret_findings, schema), texts.items(), strict=True
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.known_secrets(text, whole_matches=True)
        ]
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[:5] == (doc_id, *counts, digest(",".join(spans)))
        assert [
            span for span in row[5].split(",") if span and not span.startswith("random")
        ] == spans


def test_url_verdicts(run, read):
    rows = run(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    urls = sorted(read("pages", "page_id", "url"))
    for (page_id, host, path, rule, verdict, _, lower_bound), input_row in zip(
        rows, urls, strict=True
    ):
        assert (
            page_id == input_row[0]
            and f"://{host}{path}".lower() in input_row[1].lower()
        )
        assert verdict == verdict_by_rule.get(
            rule, "block" if lower_bound > 0.5 else "allow"
        )


def test_quality_rule_verdicts(run, read, texts):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    rows = run(
        queries.quality_rule_verdicts,
        f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean",
    )
    assert [row[:6] for row in rows] == [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in texts.items()
    ]
    labels = dict(read("labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in rows
                if row[0] in labels and not row[6]
            ]
        )
        > 0.97
    )


def test_token_file_index(run, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        run(
            queries.token_file_index,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )
        == expected
    )


def test_quality_predictions(run, read, texts):
    rows = run(
        queries.quality_predictions,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    labels = dict(read("labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, _, predicted in rows
                if held_out and doc_id in labels
            ]
        )
        > 0.95
    )


def test_repeated_passages(run, texts):
    word_counts = [len(brute_force.words(text)) for text in texts.values()]
    deduplicated_words = brute_force.remove_duplicate_spans(texts.items())
    expected = [
        (doc_id, n, n - len(words), digest(" ".join(words)))
        for doc_id, n, words in zip(texts, word_counts, deduplicated_words)
    ]
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert run(queries.repeated_passages, schema) == expected


def test_best_segmentations(run, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    rows = run(
        queries.best_segmentations, "doc_id bigint, n_pieces bigint, ids array<int>"
    )
    assert [(row[0], tokenizer.decode(row[2]), row[-1]) for row in rows] == [
        (*row, True) for row in texts.items()
    ]
