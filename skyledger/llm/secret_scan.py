"""Detect and redact credentials, using only built-in SQL functions and no shuffle.

Known formats are matched by regex. Keys in unknown formats are detected with randomness tests:

1. Every long run of key characters is a candidate. Its encoding is taken to be the smallest alphabet containing it.
2. Three tests compare it with uniform samples from that alphabet: chi-squared on the symbol counts, runs above and
   below the median, and serial correlation. Each yields a z-score, and the three scores form a vector.
3. For a random key, the vector's norm is small at any length. For names, paths and words, it grows with the square
   root of the length. This gives a p-value for the null hypothesis of ordinary text, which is never very small
   for a short candidate.
4. The Benjamini-Hochberg procedure controls the false discovery rate across each document's candidates.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    complement_spans,
    let,
    null_to_empty,
    make_struct,
    prefix_scan,
    total,
    with_struct_fields,
)

FALSE_DISCOVERY_RATE = 0.05
MIN_KEY_LENGTH = 20
RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A regex matched leftmost and without overlap. Capture ``group`` is the secret if it reaches ``min_length``."""

    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}

# Alphabets for hexadecimal, base32, base36, base62, and standard and URL-safe base64, smallest first.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    "234567" + ascii_lowercase,
    "234567" + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_uppercase + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase + "+/",
    digits + ascii_uppercase + ascii_lowercase + "_-",
)
_KEY_CHARACTER_CLASSES = ("A-Za-z0-9", "A-Za-z0-9+/", "A-Za-z0-9_-")
# Ordinary text adds at least this much per character to the sum of squared z-scores.
_TEXT_DRIFT = 0.75
# Scale and coefficients of the normal tail approximation in Abramowitz and Stegun 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_UTF32_BOM = bytes([0, 0, 0xFE, 0xFF])


def _find_pattern_matches(
    text: Column, secret_pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return each secret's ``start``, ``end`` and ``value``. Offsets are cumulative sums of match and gap lengths.

    The offsets cover the value, or the full match if ``whole_matches`` is set.
    """
    pattern = F.lit(secret_pattern.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        values = (
            F.regexp_extract_all(text, pattern, secret_pattern.group)
            if secret_pattern.group
            else matches
        )
        span_texts = matches if whole_matches else values
        spans = F.zip_with(
            ends,
            span_texts,
            lambda end, value: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        if span_texts is not values:
            spans = F.zip_with(
                spans, values, lambda secret, value: secret.withField("value", value)
            )
        valid_spans = F.filter(
            spans, lambda secret: F.length(secret["value"]) >= secret_pattern.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def _alphabet(token: Column) -> Column:
    return F.coalesce(
        *(
            F.when(token.rlike(rf"\A[{alphabet}]++\z"), alphabet)
            for alphabet in ALPHABETS
        )
    )


def randomness_scores(token: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` z-scores of a token of at least two characters.

    Each has mean 0 and variance 1 for independent, uniform symbols from the token's alphabet. The scores are null
    if no alphabet matches.
    """

    def compute_scores(alphabet: Column) -> Column:
        n = F.length(token).cast("double")
        size = F.length(alphabet).cast("double")
        squared_counts = total(
            F.split(alphabet, ""),
            lambda symbol: (n - F.length(F.replace(token, symbol))) ** 2,
        )
        chi_squared = squared_counts * size / n - n
        stddev = F.sqrt((size * size - 1) / 12)
        standardised = F.transform(
            F.split(token, ""),
            lambda symbol: (F.instr(alphabet, symbol) - (size + 1) / 2) / stddev,
        )
        products = let(
            standardised,
            lambda v: F.transform(
                F.slice(v, 2, F.size(v)), lambda value, i: value * F.get(v, i)
            ),
        )
        return let(
            products,
            lambda lag_products: make_struct(
                uniformity=(chi_squared - (size - 1))
                / F.sqrt(2 * (size - 1) * (n - 1) / n),
                runs=-total(lag_products, F.signum) / F.sqrt(n - 1),
                serial=total(lag_products) / F.sqrt(n - 1),
            ),
        )

    return let(_alphabet(token), compute_scores)


def _normal_cdf(z: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(_TAIL_COEFFICIENTS),
        F.lit(0.0),
    )
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def ordinary_text_p_value(token: Column) -> Column:
    """Return a bound on the probability that ordinary text of this length looks this random in the three tests."""
    distance = let(
        randomness_scores(token),
        lambda z: F.sqrt(z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2),
    )
    return let(distance - F.sqrt(_TEXT_DRIFT * F.length(token)), _normal_cdf)


def benjamini_hochberg(tests: Column, fdr: float) -> Column:
    """Filter an array of structs with a p-value field ``p`` to those significant at false discovery rate ``fdr``."""
    p_values = F.sort_array(F.transform(tests, lambda test: test["p"]))
    cutoff = F.array_max(
        F.filter(p_values, lambda p, i: p <= fdr * (i + 1) / F.size(tests))
    )
    return let(cutoff, lambda max_p: F.filter(tests, lambda test: test["p"] <= max_p))


def _find_random_keys(text: Column, min_length: int, fdr: float) -> Column:
    def has_mixed_char_classes(run: Column) -> Column:
        """Require at least two of digits, uppercase and lowercase, since plain words and numbers are not encoded keys."""
        return (
            sum(
                run["value"].rlike(char_class).cast("int")
                for char_class in ("[0-9]", "[A-Z]", "[a-z]")
            )
            > 1
        )

    runs = F.concat(
        *(
            _find_pattern_matches(text, SecretPattern(f"[{chars}]{{{min_length},}}"))
            for chars in _KEY_CHARACTER_CLASSES
        )
    )
    distinct_runs = let(
        F.sort_array(runs),
        lambda arr: F.filter(arr, lambda run, i: ~run.eqNullSafe(F.get(arr, i - 1))),
    )
    mixed_runs = F.filter(distinct_runs, has_mixed_char_classes)
    scored_runs = F.transform(
        mixed_runs, lambda run: run.withField("p", ordinary_text_p_value(run["value"]))
    )
    keys = let(scored_runs, lambda candidates: benjamini_hochberg(candidates, fdr))
    return F.when(text.rlike(f"[A-Za-z0-9+/_-]{{{min_length},}}"), keys).otherwise(
        F.array()
    )


def _find_secret_spans(
    text: Column, min_length: int, fdr: float, whole_matches: bool
) -> Column:
    matches_by_kind = {
        kind: _find_pattern_matches(text, pattern, whole_matches)
        for kind, pattern in SECRET_PATTERNS.items()
    }
    matches_by_kind[RANDOM_KIND] = _find_random_keys(text, min_length, fdr)

    def to_sort_keys(order: int, kind: str) -> Column:
        literals = {"order": F.lit(order), "kind": F.lit(kind)}
        return F.transform(
            matches_by_kind[kind],
            lambda s: make_struct(
                start=s["start"], **literals, longest_first=-s["end"]
            ),
        )

    def drop_contained_keys(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: (s["kind"] != RANDOM_KIND)
                | (i == 0)
                | (s["end"] > F.get(max_ends, i - 1)),
            )

        return let(
            prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest),
            filter_spans,
        )

    sorted_matches = F.sort_array(
        F.concat(
            *(to_sort_keys(order, kind) for order, kind in enumerate(matches_by_kind))
        )
    )
    spans = F.transform(
        sorted_matches,
        lambda s: make_struct(
            kind=s["kind"], start=s["start"], end=-s["longest_first"]
        ),
    )
    return let(spans, drop_contained_keys)


def find_secrets(
    docs: DataFrame,
    min_key_length: int = MIN_KEY_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    ``kind`` is either a key of ``SECRET_PATTERNS``, whose matches may overlap, or ``random`` for a key not contained
    in any other span. An assignment's span covers the assigned value; with ``whole_matches`` it starts at the name.
    Spans are sorted by start, then by kind in the order above. Null or empty text yields an empty array.
    """
    text = F.make_valid_utf8(null_to_empty("text"))
    spans = let(
        text,
        lambda t: _find_secret_spans(
            t, min_key_length, false_discovery_rate, whole_matches
        ),
    )
    return with_struct_fields(docs, make_struct(secrets=spans))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    min_key_length: int = MIN_KEY_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Run ``find_secrets`` and redact each secret in ``text``. Overlapping or adjacent spans share one placeholder.

    Offsets in ``secrets`` refer to the original text. Null text and text without secrets are left unchanged.
    """
    text = F.make_valid_utf8("text")
    secrets = F.col("secrets")

    # Each UTF-8 slice rescans the text from the start; fixed-width UTF-32 makes a slice a single copy.
    def redact(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

        return F.array_join(
            F.transform(complement_spans(secrets, F.length(text)), extract_gap),
            placeholder,
        )

    redacted_text = F.when(
        F.size(secrets) > 0, let(F.encode(text, "UTF-32"), redact)
    ).otherwise(F.col("text"))
    return find_secrets(docs, min_key_length, false_discovery_rate).withColumn(
        "text", redacted_text
    )
