"""Queries that run the text operators with production parameters and return one compact row per input row.

The input directory contains the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``pages``. Tokenizer
files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import split_on_whitespace
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from skyledger.llm.quality_rules import apply_quality_rules, fit_ngram_weights
from skyledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from skyledger.llm.segmentation import segment_documents
from skyledger.llm.simhash import find_near_duplicate_groups
from skyledger.llm.substring_dedup import remove_repeated_spans
from skyledger.llm.tasks import mark_trusted
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_pages,
)
from skyledger.storage.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
GOOD_FROM_SCORE = 0.7
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_good_document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ids of documents labelled as good quality."""
    return read_table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a hash of the matching item ids."""
    return find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, sf_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL using the rules, falling back to host and domain reputation."""
    pages_df = read_table(spark, sf_dir, "pages")
    return classify_urls(
        pages_df.select("page_id", "url"), label_pages(pages_df), URL_RULES
    ).drop("url")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, its similarity to documents labelled as good, and whether it is kept."""
    texts_df = _read_texts(spark, sf_dir)
    weights = fit_ngram_weights(
        mark_trusted(texts_df, read_good_document_ids(spark, sf_dir))
    )
    scored_df = apply_quality_rules(texts_df, weights)
    return scored_df.select(*scored_df.drop("text", "score").columns, "score")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens").path
    write_token_files(
        _read_texts(spark, sf_dir),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier and score each document, holding out a quarter of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    features_df = with_features(
        mark_trusted(
            _read_texts(spark, sf_dir),
            read_good_document_ids(spark, sf_dir).filter(~held_out),
        )
    )
    scored_df = score_quality(features_df, fit_quality_model(features_df))
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a hash of the rest."""
    kept_hash = F.sha2(F.array_join(split_on_whitespace("text"), " "), 256)
    return remove_repeated_spans(_read_texts(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", kept_hash.alias("kept_sha256")
    )


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best piece ids, its alternative segmentations, and whether the ids decode to its text."""
    segmented_df = segment_documents(
        _read_texts(spark, sf_dir), get_tokenizer_path(PIECE_MODEL)
    )
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return segmented_df.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "lossless"
    )
