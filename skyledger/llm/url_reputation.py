"""Classify URLs by explicit rules, falling back to the empirical Bayes reputation of their host.

The model is hierarchical: a host's bad-page rate has a beta prior centered on the rate of its registered domain, the
domain's on that of its public suffix, and the suffix's on that of the whole crawl. The prior strength at each level
is estimated from the data. A host is blocked only if its posterior lower bound exceeds a threshold, so two bad pages
alone do not block a host, but a new host under a spam domain can be blocked with no observations of its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    ascii_lower,
    let,
    null_to_empty,
    make_struct,
    unpack_row,
    with_struct_fields,
)
from skyledger.llm.quality_rules import fails_base_rules, text_counts
from skyledger.operators.joins import join_lookup
from skyledger.storage.scratch import stage

ALLOW, BLOCK = "allow", "block"
MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")
# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when there is too little data.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_BOILERPLATE_PATTERN = r"(?is)<(script|style|title|h1|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_host(url: Column | str) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def _site(url: Column | str) -> Column:
    """Return the host without userinfo, port or trailing dot, so that these variants share one reputation."""
    return F.regexp_replace(
        F.substring_index(_extract_host(url), "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match, make_struct(name=F.lit(rule.name), verdict=F.lit(rule.verdict))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _with_domain_hierarchy(
    sites: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``crawl``. An IP address is its own domain and has an empty suffix."""

    def last_labels(n_labels: int) -> Column:
        return F.substring_index("site", ".", -n_labels)

    def extract_suffix(extra_labels: int) -> Column:
        label_counts = sorted(
            {suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True
        )
        matches = (
            F.when(last_labels(n).isin(*public_suffixes), last_labels(n + extra_labels))
            for n in label_counts
        )
        return F.coalesce(*matches, last_labels(1 + extra_labels))

    is_ip_address = F.col("site").rlike(r"\A([0-9.]++\z|\[)")
    domain = F.when(is_ip_address, F.col("site")).otherwise(extract_suffix(1))
    suffix = F.when(is_ip_address, "").otherwise(extract_suffix(0))
    return sites.withColumns({"domain": domain, "suffix": suffix, "crawl": F.lit("")})


def estimate_prior_strength(groups: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial ``alpha + beta`` from per-group ``pages`` and ``bad`` by the method of moments.

    The more overdispersed the groups' bad-page rates are around their parent's rate, the weaker the prior.
    """
    parent_stats = (
        groups.filter("pages > 0")
        .groupBy(parent_col)
        .agg(
            F.expr("sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages)").alias(
                "scatter"
            ),
            F.expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages))").alias(
                "variance"
            ),
            F.expr("count(*) - 1").alias("freedom"),
            F.expr("sum(pages) - sum(pages * pages) / sum(pages)").alias("weight"),
        )
    )
    sums = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (weight - freedom))"
    )
    overdispersion, max_overdispersion = sums.first()
    if (max_overdispersion or 0) < 1:
        return _DEFAULT_PRIOR
    return (
        min(
            max(max_overdispersion / overdispersion - 1, _WEAKEST_PRIOR),
            _STRONGEST_PRIOR,
        )
        if overdispersion > 0
        else _STRONGEST_PRIOR
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound at ``confidence``, by Paulson's cube-root approximation.

    When a parameter is too small for the approximation, the bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1.0))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    root = F.sqrt(mean_a**2 * var_b + mean_b**2 * var_a - z * z * var_a * var_b)
    odds = (
        alpha / beta * ((mean_a**2 - z * z * var_a) / (mean_a * mean_b + z * root)) ** 3
    )
    return F.when(mean_a > z * F.sqrt(var_a), odds / (1 + odds)).otherwise(0.0)


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and its lower bound ``bad_share_bound`` for each ``site`` in ``url``.

    Each row with a non-null ``bad`` is one observation. Rows with a null ``bad`` only add their site to the output.
    """
    bad, pages = F.col("bad"), F.col("pages")
    sites = outcomes.groupBy(_site("url").alias("site")).agg(
        F.count_if(bad).cast("double").alias("bad"),
        F.count(bad).cast("double").alias("pages"),
    )
    groups = _with_domain_hierarchy(sites.filter("site <> ''"), public_suffixes)

    # Bottom-up pass. Pages within a group are correlated, so discount them to bound the group's effect on its parent.
    levels = []
    for parent_index, (_, parent_col) in enumerate(
        pairwise(_HIERARCHY_LEVELS), start=1
    ):
        groups = stage(groups)
        strength = estimate_prior_strength(groups, parent_col)
        discount = (strength + 1) / (strength + F.greatest(pages, F.lit(1.0)))
        levels.append((groups, parent_col, strength, discount))
        discounted_counts = F.sum(bad * discount).alias("bad"), F.sum(
            pages * discount
        ).alias("pages")
        groups = groups.groupBy(*_HIERARCHY_LEVELS[parent_index:]).agg(
            *discounted_counts
        )

    # Top-down pass. A group's prior mean is its parent's posterior mean, leaving out the group's own contribution.
    posterior = groups.withColumns({"alpha": bad + 1, "weight": pages + 2})
    for groups, parent_col, strength, discount in reversed(levels):
        prior_mean = (F.col("alpha") - bad * discount) / (
            F.col("weight") - pages * discount
        )
        with_prior = join_lookup(
            groups, posterior.select(parent_col, "alpha", "weight"), [parent_col]
        )
        alpha = F.greatest(strength * prior_mean + bad, F.lit(1e-9))
        posterior = with_prior.withColumns({"alpha": alpha, "weight": strength + pages})

    alpha, weight = F.col("alpha"), F.col("weight")
    lower_bound = beta_lower_bound(alpha, weight - alpha, confidence)
    return posterior.select(
        "site",
        (alpha / weight).alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Return ``url`` and a heuristic ``bad`` label derived from each page's ``html``, for unlabeled crawls.

    A page is bad if its content is too short, too repetitive, or has at least one symbol per five words. Null
    ``html`` yields a null label.
    """

    def is_bad(counts: Column) -> Column:
        has_too_many_symbols = 5 * counts["n_symbols"] >= counts["n_words"]
        return (
            fails_base_rules(counts["n_words"], counts["n_repeat_words"])
            | has_too_many_symbols
        )

    label = let(
        let(F.regexp_replace("html", _BOILERPLATE_PATTERN, " "), text_counts), is_bad
    )
    return pages.select("url", F.when(F.col("html").isNotNull(), label).alias("bad"))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` for each ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when
    the lower bound from ``compute_host_reputation`` over ``outcomes`` exceeds ``max_bad_share``. A URL that is null
    or lacks ``://`` has an empty host and path and no reputation, and is allowed. If ``outcomes`` is empty, only
    rules can block a URL.
    """
    unlabeled_urls = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = compute_host_reputation(
        outcomes.select("url", "bad").unionByName(unlabeled_urls),
        confidence,
        public_suffixes,
    )
    packed = pages.select(_site("url").alias("site"), F.struct("*").alias("page"))

    url = F.col("page")["url"]
    host = _extract_host(url)
    path = F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)
    scored = with_struct_fields(
        join_lookup(packed, reputation, ["site"], "left"),
        make_struct(host=host, path=path),
    )
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule["verdict"],
        F.when(F.col("bad_share_bound") > max_bad_share, BLOCK).otherwise(ALLOW),
    )
    output_columns = (
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
    return unpack_row(scored.select("page", *output_columns), "page")
