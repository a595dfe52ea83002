"""All credentials in this module are fake and grant no access."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.llm.secret_scan import (
    ALPHABETS,
    benjamini_hochberg,
    find_secrets,
    randomness_scores,
    redact_secrets,
)
from tests.builders import plan_of
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows

HEX, BASE62 = ALPHABETS[0], ALPHABETS[6]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndNamespace",
    "usr/local/lib/python3/site-packages",
    "docs/Reference/Functions/Strings",
    "MAXIMUM_CONNECTIONS_PER_HOST_V2",
    "how-to-bake-10-loaves-of-bread-at-once",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "supercalifragilisticexpialidocious",
]


def generate_fake_key(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def collect_secret_spans(texts):
    secrets_df = find_secrets(documents(list(enumerate(texts)))).select(
        "doc_id", "secrets"
    )
    return [list(map(tuple, spans)) for _, spans in sorted(secrets_df.collect())]


def test_known_patterns_match_brute_force():
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    parts += ["0123abcd", "ABCDEFG", "x.y-z/+", "secret=", "passwd: '"]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    texts += (
        ["token=" + "v" * n for n in (11, 12)]
        + ["AKIA" + "Q" * n for n in (13, 14)]
        + ["f" * 15, "f" * 16]
    )
    texts += ['token=secret="hidden-by-a-failing-match"', "é 0123456789abcdef" * 5000]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(texts)
    ]
    assert actual == list(map(brute_force.known_secrets, texts))
    assert len(Counter(kind for spans in actual[:300] for kind, _, _ in spans)) == 3


def test_randomness_scores_match_reference_formulas():
    def compute_expected_scores(token, alphabet):
        n = len(token)
        size = len(alphabet)
        counts = Counter(token)
        chi_squared = sum(
            (counts[symbol] - n / size) ** 2 / (n / size) for symbol in alphabet
        )
        centered_values = [alphabet.index(symbol) - (size - 1) / 2 for symbol in token]
        sign_changes = sum((a > 0) != (b > 0) for a, b in pairwise(centered_values))
        return (
            (chi_squared - size + 1) / math.sqrt(2 * (size - 1) * (1 - 1 / n)),
            (sign_changes - (n - 1) / 2) / math.sqrt((n - 1) / 4),
            sum(a * b for a, b in pairwise(centered_values))
            / ((size**2 - 1) / 12)
            / math.sqrt(n - 1),
        )

    rng = random.Random(2)
    tokens = [alphabet + generate_fake_key(rng, alphabet, 30) for alphabet in ALPHABETS]
    rows = sorted(
        documents(list(enumerate(tokens)))
        .select("doc_id", randomness_scores(F.col("text")))
        .collect()
    )
    assert [tuple(row[1]) for row in rows] == [
        pytest.approx(compute_expected_scores(*pair)) for pair in zip(tokens, ALPHABETS)
    ]


def test_detects_keys_across_encodings_and_ignores_non_secrets():
    rng = random.Random(3)
    keys = [
        generate_fake_key(rng, alphabet, 40)
        for alphabet in ALPHABETS[1:]
        for _ in range(25)
    ]
    *key_spans, non_secret_spans = collect_secret_spans(
        [*(f"é see {key}, then" for key in keys), " ".join(NON_SECRET_TEXTS)]
    )
    assert sum(spans == [("random", 6, 46)] for spans in key_spans) >= 0.97 * len(keys)
    assert non_secret_spans == [] and not any(collect_secret_spans(NON_SECRET_TEXTS))


def test_only_long_keys_are_significant_among_many_candidates():
    rng = random.Random(4)
    non_secret_text = " ".join(NON_SECRET_TEXTS * 30)
    short_keys, long_keys = (
        [generate_fake_key(rng, BASE62, length) for _ in range(20)]
        for length in (22, 64)
    )
    assert sum(map(len, collect_secret_spans(short_keys))) >= 14
    assert [
        sum(map(len, collect_secret_spans(f"{key} {non_secret_text}" for key in keys)))
        for keys in (short_keys, long_keys)
    ] == [0, 20]


def test_benjamini_hochberg_applies_step_up_rule_and_includes_ties(spark):
    candidates = F.transform(
        F.lit([0.9, 0.035, 0.03, 0.03]), lambda p: F.struct(p.alias("p"))
    )
    assert spark.range(1).select(benjamini_hochberg(candidates, 0.05)["p"]).first()[
        0
    ] == [0.035, 0.03, 0.03]


def test_redaction_merges_overlapping_spans_and_preserves_other_content():
    key = generate_fake_key(random.Random(5), HEX, 32)
    redactions = {
        f'😀 token = "x{key}.y" and {key}\ufeffend': '😀 token = "[SECRET]" and [SECRET]\ufeffend',
        f"{key}AKIA{'Q' * 16}": "[SECRET]",
        f"é {key}" * 5000: "é [SECRET]" * 5000,
    }
    redacted_df = redact_secrets(
        documents([*enumerate(redactions), *EDGE_CASE_ROWS], "secrets")
    )
    assert sort_rows(redacted_df.select("doc_id", "text")) == sort_rows(
        [*enumerate(redactions.values()), *EDGE_CASE_ROWS]
    )
    assert redacted_df.columns == ["doc_id", "text", "lang", "secrets"]
    assert not any(
        operator in plan_of(redacted_df) for operator in ("Python", "Arrow", "Exchange")
    )


def test_redaction_handles_empty_input():
    assert redact_secrets(documents([])).isEmpty()


def test_whole_match_includes_key_name_but_min_length_applies_to_value():
    texts = [
        '😀 Token = "' + "a" * 16 + '"',
        "password=" + "v" * 11,
        "f" * 16 + "api_key:" + "v" * 12,
    ]
    rows = (
        find_secrets(documents(list(enumerate(texts))), whole_matches=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        [("assign", 2, 27), ("hex", 11, 27)],
        [],
        [("hex", 0, 17), ("assign", 16, 36)],
    ]
