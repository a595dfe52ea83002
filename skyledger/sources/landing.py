"""Landing zone: flattened rows stored as JSON Lines, with values as received and before any validation.

The archive has limited retention, so reprocessing depends on these files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_strict_date
from skyledger.functions.documents import (
    CORRUPT_RECORD_COLUMN,
    is_json_number,
    json_string,
    evaluate_once,
    parse_object,
)
from skyledger.operators.keyed import empty
from skyledger.schema import (
    KEY,
    MEASURES,
    STRING,
    TEXT_LINE,
    VARIANT,
    Measure,
    bronze,
    build_schema,
)
from skyledger.storage.files import Location
from skyledger.storage.journal import Journal
from skyledger.storage.sizing import with_concurrent_writers

MAX_PLAIN_LINES = 20_000


def choose_compression(df: DataFrame) -> str:
    """Use gzip for large outputs, since every line repeats the field names. Keep small ones human-readable."""
    return "gzip" if df.limit(MAX_PLAIN_LINES + 1).count() > MAX_PLAIN_LINES else "none"


def landing_folder_name() -> Column:
    """Return the folder name for the row's date window."""
    return F.concat_ws("_", F.lit("weather"), "start_date", "end_date")


def write_landings(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = ("landing",),
    measures: Sequence[Measure] = MEASURES,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, overwriting only the partitions that receive rows.

    An overwritten landing may be the only copy of an earlier archive response, so it is kept in ``_superseded``.
    """
    with with_concurrent_writers(
        df.select(*partition_by, *bronze(measures).names)
    ) as output_df:
        writer = output_df.write.partitionBy(*partition_by).options(
            ignoreNullFields=False, compression=choose_compression(df)
        )
        Journal(df.sparkSession, folder).replace_partitions(
            writer.json, len(partition_by)
        )


def read_landings(
    spark: SparkSession,
    folder: str,
    partition_by: Sequence[str] = ("landing",),
    names: Sequence[str] | None = None,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Read the output of ``write_landings``. If ``names`` is given, file listing is limited to those landings."""
    schema = build_schema(
        build_schema(**dict.fromkeys(partition_by, STRING)), bronze(measures)
    )
    existing = {
        name.removeprefix("landing=")
        for name in Location(spark, folder).names()
        if name.startswith("landing=")
    }
    paths = [
        f"{folder}/landing={name}"
        for name in sorted(existing if names is None else existing.intersection(names))
    ]
    if not paths:
        return empty(spark, schema)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.json(paths, mode="FAILFAST").select(*schema.names)


def parse_lines(lines: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Parse landed JSON lines, adding a ``status`` and, when it is 'ok', the typed key and measure columns.

    The other statuses are 'blank', 'bad_json', 'bad_key' and 'bad_measure'. Missing measures are null.
    """
    line, fields = F.col("line"), F.col("fields")
    measure_names = [measure.name for measure in measures]
    json_schema = build_schema(**dict.fromkeys([*KEY, *measure_names], VARIANT))
    parsed_df = (
        lines.select(
            *TEXT_LINE.names,
            evaluate_once(parse_object(line, json_schema)).alias("fields"),
        )
        .withColumns({name: json_string(fields[name]) for name in KEY})
        .withColumn("observed_date", parse_strict_date("observed_date"))
    )
    all_numeric = F.least(
        fields[CORRUPT_RECORD_COLUMN].isNull(),
        *(is_json_number(fields[name]) for name in measure_names),
    )
    status = (
        F.when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(fields.isNull(), "bad_json")
        .when(F.col("city_id").isNull() | F.col("observed_date").isNull(), "bad_key")
        .when(~all_numeric, "bad_measure")
        .otherwise("ok")
    )
    typed_columns = {name: F.col(name) for name in KEY}
    typed_columns |= {name: fields[name].try_cast("double") for name in measure_names}
    is_ok = F.col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        *TEXT_LINE.names,
        "status",
        *(F.when(is_ok, column).alias(name) for name, column in typed_columns.items()),
    )
