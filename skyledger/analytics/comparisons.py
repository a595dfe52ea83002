"""Comparisons of the fact table with a peer provider or with a snapshot that is about to be restored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.stations import select_mean_temperatures
from skyledger.functions.dates import date_literal, month_start
from skyledger.functions.measures import (
    is_plausible,
    build_measure_structs,
    plausible_or_null,
)
from skyledger.functions.numbers import (
    abs_exceeds,
    finite_or_null,
    to_millionths,
    pearson_correlation,
)
from skyledger.functions.text import concat_matching_names
from skyledger.operators.coverage import get_date_range
from skyledger.operators.keyed import latest, union_by_name
from skyledger.operators.segmentation import segment_series
from skyledger.schema import (
    KEY,
    MEASURE_NAMES,
    MEASURES,
    PRECIPITATION,
    TEMPERATURES,
    WINDSPEED,
    Measure,
)
from skyledger.storage.scratch import stage

# Maximum difference between providers that still counts as a match, in each measure's unit.
PEER_TOLERANCES = {
    **dict.fromkeys(TEMPERATURES, 2.0),
    PRECIPITATION: 5.0,
    WINDSPEED: 10.0,
}


def get_latest_publications(peer: DataFrame) -> DataFrame:
    """Return the peer provider's most recently published record for each key."""
    return latest(peer, KEY, ["published_at"])


def _pack_measures(df: DataFrame, struct_name: str) -> DataFrame:
    return df.select(*KEY, F.struct(*MEASURE_NAMES).alias(struct_name))


def _in_date_range_of(other: DataFrame, margin_days: int = 0) -> Column:
    """Build a filter for the date range of ``other``. The bounds are literals to allow predicate pushdown."""
    min_date, max_date = map(date_literal, get_date_range(other))
    return F.col("observed_date").between(
        F.date_sub(min_date, margin_days), F.date_add(max_date, margin_days)
    )


def diff_snapshot(snapshot: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the snapshot keys that a restore would insert or update, with the names of the changed measures."""
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in MEASURE_NAMES
    }
    is_stored = F.col("stored").isNotNull()
    return (
        snapshot.join(
            _pack_measures(facts.filter(_in_date_range_of(snapshot)), "stored"),
            list(KEY),
            "left",
        )
        .select(
            *KEY,
            F.when(is_stored, "changed").otherwise("added").alias("change"),
            F.when(is_stored, concat_matching_names(change_flags)).alias(
                "changed_measures"
            ),
        )
        .filter("change = 'added' OR changed_measures IS NOT NULL")
    )


def reconcile(facts: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the match status and the differing measures for every key in either provider."""
    diffs = {
        m: finite_or_null(f"stored.{m.name}") - finite_or_null(f"peer.{m.name}")
        for m in PEER_TOLERANCES
    }
    compared_count = sum(diff.isNotNull().cast("int") for diff in diffs.values())
    differing_measures = concat_matching_names(
        {m.name: abs_exceeds(diff, PEER_TOLERANCES[m]) for m, diff in diffs.items()}
    )
    status = (
        F.when(F.col("peer").isNull(), "stored_only")
        .when(F.col("stored").isNull(), "peer_only")
        .when(F.col("differing").isNotNull(), "differ")
        .when(F.col("compared") == 0, "incomparable")
        .otherwise("agree")
    )
    # Facts outside the peer's date range cannot match, so exclude them from the join to avoid shuffling them.
    in_peer_range = _in_date_range_of(peer)
    joined = _pack_measures(facts.filter(in_peer_range), "stored").join(
        _pack_measures(get_latest_publications(peer), "peer"), list(KEY), "full"
    )
    return (
        union_by_name(
            [
                joined,
                _pack_measures(facts.filter(~in_peer_range.eqNullSafe(True)), "stored"),
            ]
        )
        .withColumns({"compared": compared_count, "differing": differing_measures})
        .select(*KEY, status.alias("status"), "compared", "differing")
    )


def blend_providers(
    facts: DataFrame, peer: DataFrame, cities: DataFrame, min_shared_days: int = 30
) -> DataFrame:
    """Build one series per known city, falling back to the peer where a stored value is missing or implausible.

    ``from_peer`` lists the measures filled from the peer. Peer temperatures are bias-corrected by the city's median
    difference between the providers, given at least ``min_shared_days`` overlapping days.
    """

    def pack_plausible_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return _pack_measures(
            df.withColumns(
                {measure.name: plausible_or_null(measure) for measure in MEASURES}
            ),
            struct_name,
        )

    def compute_median_diff(name: str) -> Column:
        diff = F.col(f"stored.{name}") - F.col(f"peer.{name}")
        median = F.get(
            F.sort_array(F.collect_list(diff)),
            F.shiftright(F.count(diff) - 1, 1).cast("int"),
        )
        return F.when(F.count(diff) >= min_shared_days, median).alias(name)

    # Facts outside the peer's date range cannot match, so exclude them from the join to avoid shuffling them.
    in_peer_range = _in_date_range_of(peer)
    latest_peer = pack_plausible_measures(get_latest_publications(peer), "peer")
    joined = stage(
        pack_plausible_measures(facts.filter(in_peer_range), "stored").join(
            latest_peer, list(KEY), "full"
        )
    )
    offsets = joined.groupBy("city_id").agg(
        F.struct(*(compute_median_diff(m.name) for m in TEMPERATURES)).alias("offset")
    )
    combined = union_by_name(
        [
            joined.join(offsets, "city_id"),
            pack_plausible_measures(
                facts.filter(~in_peer_range.eqNullSafe(True)), "stored"
            ),
        ]
    )

    fallbacks = {m.name: F.col(f"peer.{m.name}") for m in MEASURES}
    fallbacks |= {
        m.name: fallbacks[m.name] + F.zeroifnull(f"offset.{m.name}")
        for m in TEMPERATURES
    }
    uses_fallback = {
        name: F.col(f"stored.{name}").isNull() & value.isNotNull()
        for name, value in fallbacks.items()
    }
    return combined.join(cities, "city_id", "left_semi").select(
        *KEY,
        *(
            F.coalesce(f"stored.{name}", value).alias(name)
            for name, value in fallbacks.items()
        ),
        concat_matching_names(uses_fallback).alias("from_peer"),
    )


def compute_provider_bias(facts: DataFrame, peer: DataFrame) -> DataFrame:
    """Compute agreement statistics per city and measure, over days where both providers have plausible values."""

    def build_agreement_aggs(measure: Measure) -> dict[str, Column]:
        col_names = f"stored.{measure.name}", f"peer.{measure.name}"
        both_plausible = is_plausible(measure, col_names[0]) & is_plausible(
            measure, col_names[1]
        )
        stored_value, peer_value = (
            F.when(both_plausible, F.col(name)) for name in col_names
        )
        return {
            "pairs": F.count(stored_value),
            "stored_mean": F.avg(stored_value),
            "peer_mean": F.avg(peer_value),
            "mean_abs_diff": F.avg(F.abs(stored_value - peer_value)),
            "rms_diff": F.sqrt(F.avg(F.pow(stored_value - peer_value, 2))),
            "correlation": pearson_correlation(stored_value, peer_value),
        }

    joined = _pack_measures(facts.filter(_in_date_range_of(peer)), "stored").join(
        _pack_measures(get_latest_publications(peer), "peer"), list(KEY)
    )
    city_stats = joined.groupBy("city_id").agg(
        build_measure_structs(build_agreement_aggs).alias("measures")
    )
    return city_stats.select("city_id", F.inline("measures")).filter("pairs > 0")


def detect_date_misalignment(
    facts: DataFrame, peer: DataFrame, max_shift: int = 2, min_pairs: int = 15
) -> DataFrame:
    """Find the day shift that best aligns the stored and peer mean temperatures, per city and month."""
    shifted_peer = (
        select_mean_temperatures(get_latest_publications(peer), "peer_value")
        .withColumn("shift", F.explode(F.lit(list(range(-max_shift, max_shift + 1)))))
        .withColumn("observed_date", F.date_sub("observed_date", "shift"))
    )
    errors = (
        select_mean_temperatures(facts.filter(_in_date_range_of(peer, max_shift)))
        .join(shifted_peer, list(KEY))
        .groupBy("city_id", month_start("observed_date").alias("month"), "shift")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(F.col("value") - F.col("peer_value"))).alias("error"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
    best_fit = F.min(
        F.struct(to_millionths(F.col("error")), F.abs("shift"), "shift", "error")
    )
    monthly_shifts = errors.groupBy("city_id", "month").agg(
        best_fit["shift"].alias("best_shift"),
        best_fit["error"].alias("best_error"),
        F.max(F.when(F.col("shift") == 0, F.col("error"))).alias("unshifted_error"),
    )
    return monthly_shifts.filter("unshifted_error IS NOT NULL")


def detect_level_shifts(
    facts: DataFrame, peer: DataFrame, min_days: int = 15, min_jump: float = 1.0
) -> DataFrame:
    """Segment each city's history at change points in its offset from the peer, such as site or sensor changes."""
    offsets = (
        select_mean_temperatures(facts.filter(_in_date_range_of(peer)), "ours")
        .join(
            select_mean_temperatures(get_latest_publications(peer), "theirs"), list(KEY)
        )
        .select(*KEY, (F.col("ours") - F.col("theirs")).alias("value"))
    )
    return segment_series(offsets, min_days, min_jump)
