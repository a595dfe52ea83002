"""All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import URL_RULES
from skyledger.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    classify_urls,
    label_pages,
    estimate_prior_strength,
)
from tests.llm.corpus import (
    generate_noisy_text,
    documents,
    sort_rows,
    generate_clean_text,
)


def pages(urls, *conflicting_columns):
    return documents(
        [(1, url) for url in urls], *conflicting_columns
    ).withColumnRenamed("text", "url")


def outcomes(spark, **host_counts):
    """Build labelled pages from ``host=(n_bad, n_good)`` arguments, with underscores in place of dots in host names."""
    url_counts = {
        f"http://{host.replace('_', '.')}/": counts
        for host, counts in host_counts.items()
    }
    rows = [
        (url, page_index < n_bad)
        for url, (n_bad, n_good) in url_counts.items()
        for page_index in range(n_bad + n_good)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://unjudged.org/", None)], "url string, bad boolean"
    )


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    long_path = "/" + "é" * 200_000
    expected = [
        (
            "HTTP://A.Example.NET/en/X?q=/de/#y",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            "http://example.net?to=http://example.com/de/",
            "example.net",
            "",
            None,
            ALLOW,
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", ALLOW),
        ("http://a.io/bc", "a.io", "/bc", "io/bc", BLOCK),
        (f"ftp://net{long_path}", "net", long_path, "net/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.net/")],
    ]
    rules = (*URL_RULES, UrlRule(ALLOW, "a.io"), UrlRule(BLOCK, "io", "/bc"))
    classified_df = classify_urls(
        pages([row[0] for row in expected], "site", "page", "Host"),
        outcomes(spark).limit(0),
        rules,
    )
    assert sort_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert sort_rows(classified_df.select("site", "page").distinct()) == [
        ("theirs", "theirs")
    ]


def assert_verdicts(spark, expected, **host_counts):
    """Assert host verdicts for a crawl containing ``host_counts``, 30 reputable domains and one spam domain."""
    host_counts |= {
        f"{subdomain}_site{i}_co_uk": (1, 19)
        for i in range(30)
        for subdomain in ("www", "shop")
    }
    host_counts |= {f"farm{i}_spam_co_uk": (19, 1) for i in range(6)}
    classified_rows = classify_urls(
        pages([f"https://{host}/a" for host in expected]),
        outcomes(spark, **host_counts),
    ).collect()
    assert {row.host: row.verdict for row in classified_rows} == expected
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in classified_rows)


def test_unseen_host_inherits_domain_reputation_when_within_domain_variance_is_low(
    spark,
):
    expected = {
        "never-seen.spam.co.uk": BLOCK,
        "never-seen.co.uk": ALLOW,
        "192.0.2.1": ALLOW,
    }
    assert_verdicts(spark, expected)


def test_blocking_requires_host_level_evidence_when_within_domain_variance_is_high(
    spark, as_if_huge
):
    allowed = dict.fromkeys(
        ["www.site1.co.uk", "unlucky.site0.co.uk", "never-seen.spam.co.uk"], ALLOW
    )
    blocked = dict.fromkeys(
        ["hacked.site1.co.uk", "me@hacked.site1.co.uk.:8080", "farm0.spam.co.uk"], BLOCK
    )
    assert_verdicts(
        spark,
        allowed | blocked,
        unlucky_site0_co_uk=(2, 0),
        hacked_site1_co_uk=(900, 100),
    )


def test_recovers_known_prior_strength(spark):
    rng = random.Random(1)
    sizes = [rng.choice([1, 5, 40]) for _ in range(5000)]
    rows = [
        ("all", float(size), float(rng.binomialvariate(size, rng.betavariate(3, 9))))
        for size in sizes
    ]
    groups_df = spark.createDataFrame(rows, "parent string, pages double, bad double")
    assert estimate_prior_strength(groups_df, "parent") == pytest.approx(12, rel=0.15)


def test_beta_lower_bound_approximates_exact_quantile(spark):
    grid = (np.arange(200_000) + 0.5) / 200_000
    shape_params = [
        (a, b) for a in (0.05, 1.0, 2.5, 20.0, 900.0) for b in (1.0, 3.0, 50.0, 700.0)
    ]
    params_df = spark.createDataFrame(shape_params, "a double, b double")
    bounds_df = params_df.select("*", beta_lower_bound(F.col("a"), F.col("b"), 0.95))
    for a, b, bound in bounds_df.collect():
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cumulative = np.cumsum(np.exp(log_density - log_density.max()))
        assert bound == pytest.approx(
            grid[np.searchsorted(cumulative, 0.05 * cumulative[-1])], abs=0.01
        )


def test_page_labels_ignore_html_boilerplate(spark):
    html_template = f"<head><title>|</title></head><script>{generate_noisy_text(0)}</script><!-- {generate_noisy_text(1)} --><nav>{generate_clean_text(2)}</nav>%s"
    contents = [
        f"<p>{generate_clean_text(1)} &amp;</p>",
        generate_noisy_text(0),
        "<b>Too short</b>",
        "buy now " * 50,
        "<" * 100_000,
    ]
    rows = [
        *((str(i), html_template % content) for i, content in enumerate(contents)),
        ("5", ""),
        ("6", None),
    ]
    labelled_df = label_pages(spark.createDataFrame(rows, "url string, html string"))
    assert [is_bad for _, is_bad in sort_rows(labelled_df)] == [
        False,
        True,
        True,
        True,
        True,
        True,
        None,
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages([]), outcomes(spark).limit(0), URL_RULES).isEmpty()
