"""Small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ba", "ki", "lo", "mu", "ne", "ra", "si", "tö", "vu", "ze"]
VOCABULARY = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ("", "n", "st")
]
WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]


def generate_clean_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, WEIGHTS, k=n_words)
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 1])[0] for word in words)


def generate_noisy_text(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by applying one of three noise patterns to clean text."""
    words = generate_clean_text(seed, n_words).split()
    return (" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper())[seed % 3]


# Null IDs and texts, blank and single-word texts, a duplicate row, one ID with two texts, and two very long texts.
EDGE_CASE_ROWS = [
    (None, None),
    (None, generate_clean_text(900)),
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "Ünï\u00a0▁\U0001f600\x00\x1c"),
    (905, generate_clean_text(905)),
    (905, generate_clean_text(905)),
    (905, generate_clean_text(906)),
    (-(2**63), generate_clean_text(907, 40_000)),
    (2**63 - 1, "x" * 100_000),
]


def table(**columns: pa.Array) -> DataFrame:
    return SparkSession.active().createDataFrame(pa.table(columns)).coalesce(3)


def documents(rows: list[tuple], *conflicting_columns: str) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, a null ``lang``, and a literal column per ``conflicting_columns`` name."""
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    lang = pa.nulls(len(ids), pa.string())
    docs_df = table(
        doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string()), lang=lang
    )
    return docs_df.select(
        "*", *(F.lit("theirs").alias(name) for name in conflicting_columns)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
