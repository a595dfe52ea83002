"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
Every stage except the last preserves its input columns, regardless of their names, and reads only ``doc_id`` and
``text``. Empty input produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import unpack_row
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.quality_rules import apply_quality_rules, fit_ngram_weights
from skyledger.llm.queries import (
    PIECE_MODEL,
    read_good_document_ids,
    read_table,
    get_tokenizer_path,
)
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.segmentation import segment_documents
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.tasks import mark_trusted
from skyledger.storage.scratch import create_scratch_folder, scratch_scope


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so operator outputs cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or dissimilar to those labelled as good.

    Identical rows get the same result.
    """
    weights = fit_ngram_weights(
        mark_trusted(docs, read_good_document_ids(spark, sf_dir))
    )
    return (
        apply_quality_rules(_pack_row(docs), weights)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group (nulls last)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match."""
    contamination = find_contamination(
        _pack_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.filter("n_hit = 0").select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted rows.

    No rows are dropped, and null texts stay null.
    """
    redacted = redact_secrets(_pack_row(docs))
    updated_cols = [F.col("text")]
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols.append(
            F.when(F.size("secrets") > 0, length)
            .otherwise(F.col("document.n_chars"))
            .alias("n_chars")
        )
    return unpack_row(redacted.select("document", *updated_cols), "document")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece IDs and next-best segmentations. Null and empty texts yield no IDs."""
    return segment_documents(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage as Parquet.

    Each output is deleted once the next is written, so scratch space holds at most two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage_fn in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(folder.path, mode="append")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
