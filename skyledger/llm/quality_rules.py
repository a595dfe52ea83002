"""Filter documents by their similarity to trusted text, using only built-in SQL functions.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted text and one on the full raw corpus
(Xie et al., NeurIPS 2023). A document's score is the mean log-likelihood ratio of its n-grams. All documents are
compared with a fixed threshold, so results do not depend on sampling or partitioning. Only counts are shuffled.

Duplicates are counted in both models, so untrusted text that is heavily duplicated in the corpus scores low.
"""

import math
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import evaluate_once
from skyledger.llm.columns import (
    let,
    null_to_empty,
    make_struct,
    total,
    with_struct_fields,
    split_on_whitespace,
)

NUM_BUCKETS = 1 << 15
PSEUDO_COUNT = 10.0
SCORE_THRESHOLD = -0.2

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"
_DELIMITER_PATTERN = (
    "["
    + "".join(rf"\x{ord(char):02X}" for char in string.punctuation + "\t\n\v\f\r")
    + "]"
)
# Java's regex engine scans for a single character faster than for a quantified one, hence XX* instead of X+.
_DELIMITER_RUN_PATTERN = f"{_DELIMITER_PATTERN}{_DELIMITER_PATTERN}*"


def _tokenise(text: Column | str) -> Column:
    """Tokenise text. Punctuation and line breaks start a new token, so their counts are not spread across words."""
    return F.split(
        F.regexp_replace(
            F.nullif(null_to_empty(text), F.lit("")), _DELIMITER_RUN_PATTERN, " $0"
        ),
        " ",
    )


def _shift_left(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, F.size(values))


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return the buckets of the unigram and bigram starting at ``token``. ``next_token`` is null for the last token."""
    return [
        ngram_hash.bitwiseAND(buckets - 1)
        for ngram_hash in (F.hash(token), F.hash(token, next_token))
    ]


def fit_ngram_weights(
    docs: DataFrame, buckets: int = NUM_BUCKETS, pseudo_count: float = PSEUDO_COUNT
) -> list[float]:
    """Compute each bucket's log-probability ratio between the ``trusted`` rows and all rows, in a single scan.

    Both models are smoothed in the same proportion, ``pseudo_count`` trusted n-grams per bucket, so buckets with
    few observations get a weight near 0. If there is no trusted text, all weights are 0.
    """
    if buckets.bit_count() != 1:
        raise ValueError("the number of buckets must be a power of two")
    # Use generators to keep the per-token loop in codegen; higher-order functions would be interpreted.
    tokenised_df = docs.select(
        "trusted", evaluate_once(_tokenise("text")).alias("tokens")
    )
    tokens_df = tokenised_df.select("*", F.posexplode("tokens").alias("place", "token"))
    bucket_cols = _ngram_buckets(
        F.col("token"), F.get("tokens", F.col("place") + 1), buckets
    )
    ngrams_df = tokens_df.select(
        "trusted", F.explode(F.array(*bucket_cols)).alias("bucket")
    )
    counts = (
        ngrams_df.groupBy("bucket")
        .agg(F.count_if("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    weights = [0.0] * buckets
    for row in counts:
        weights[row.bucket] = math.log(
            (row.target + pseudo_count) / (row.raw * trusted_fraction + pseudo_count)
        )
    return weights


def mean_log_likelihood_ratio(text: Column | str, weights: Sequence[float]) -> Column:
    """Return the mean weight of the text's n-grams in nats, or 0 if it has none."""
    # Spark constant-folds this into one array, which is much cheaper to build than one expression per weight.
    weight_lookup = F.split(
        F.lit(",".join(f"{weight:.6f}" for weight in weights)), ","
    ).cast("array<double>")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(weights))
        return F.get(weight_lookup, unigram) + F.get(weight_lookup, bigram)

    def mean_weight(tokens: Column) -> Column:
        return total(F.zip_with(tokens, _shift_left(tokens, 1), score_token)) / (
            2 * F.size(tokens)
        )

    return F.coalesce(let(_tokenise(text), mean_weight), F.lit(0.0))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def keep_duplicates(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: F.get(keys, i).isin(
                    F.get(keys, i - 1), F.get(keys, i + 1)
                ),
            )

        return let(F.transform(sorted_entries, key), keep_duplicates)

    return let(F.sort_array(entries), filter_sorted)


def _hash_windows(words: Column) -> Column:
    """Hash each window of ``REPEAT_WINDOW`` words by repeatedly combining pairs of shorter, possibly overlapping ones."""
    hashes, window_size = words, 1
    while window_size < REPEAT_WINDOW:
        shift = min(window_size, REPEAT_WINDOW - window_size)
        hashes = let(
            hashes,
            lambda prev: F.zip_with(
                prev, _shift_left(prev, shift), lambda a, b: F.xxhash64(a, b)
            ),
        )
        window_size += shift
    return F.slice(hashes, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur more than once. Hash matches are verified against the actual words."""

    def format_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.concat_ws(
            " ", *(F.get(words, start + shift) for shift in range(REPEAT_WINDOW)), start
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts, _shift_left(starts, 1), lambda start, next_start: next_start - start
        )
        return total(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))

    def count_repeats(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda window_hash, start: F.shiftleft(window_hash, 31) + start
        )
        candidates = F.transform(
            _filter_duplicate_keys(packed, lambda entry: F.shiftright(entry, 31)),
            format_window,
        )
        repeated = _filter_duplicate_keys(
            candidates, lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW)
        )
        starts = F.sort_array(
            F.transform(
                repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
            )
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    return let(_hash_windows(words), count_repeats)


def text_counts(text: Column | str) -> Column:
    """Return a struct of text statistics for the heuristic rules; see ``apply_quality_rules``."""
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in fields.items()}
        )

    return let(split_on_whitespace(text), build_counts)


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Flag text that is too short or too repetitive, which n-gram frequencies cannot detect."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def apply_quality_rules(
    docs: DataFrame, weights: Sequence[float], threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add text statistics, a ``score`` based on ``weights`` from ``fit_ngram_weights``, and the filter flags.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in five-word windows that occur more than once).
    ``base_failed`` flags documents with fewer than ten words, including null and empty text, or over 20% repeated words.

    ``kept`` is true if the base rules pass and ``score >= threshold``. A score of 0 means the text is equally likely
    under both models. The default threshold is below 0, so a document is only rejected on evidence of low quality.
    """
    scored_df = with_struct_fields(
        with_struct_fields(docs, text_counts("text")),
        make_struct(score=mean_log_likelihood_ratio("text", weights)),
    )
    failed = fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    return with_struct_fields(
        scored_df,
        make_struct(base_failed=failed, kept=~failed & (F.col("score") >= threshold)),
    )
