"""The CSV snapshot: a sorted, deterministic export of the fact table from which the warehouse can be rebuilt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_strict_date
from skyledger.functions.documents import evaluate_once
from skyledger.functions.text import parse_csv_fields, is_csv_number
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import conform_to_schema, latest
from skyledger.operators.ordering import (
    with_rows_before_and_total,
    with_range_label,
    with_rows_before,
)
from skyledger.schema import (
    KEY,
    LONG,
    MEASURES,
    TEXT_LINE,
    Measure,
    observation_schema,
    build_schema,
)
from skyledger.storage.files import Location
from skyledger.storage.journal import Journal
from skyledger.storage.scratch import stage

MIN_ROWS_PER_FILE = 100_000
MAX_FILES = 100_000

# Spark shuffles into up to 200 partitions without buffering rows. More are used only to keep each task's sort small.
_UNBUFFERED_TASKS = 192
_ROWS_PER_TASK = 2_000_000

_DATASET = "fact_daily_weather.csv"
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(
    facts: DataFrame,
    folder: str,
    min_rows_per_file: int = MIN_ROWS_PER_FILE,
    measures: Sequence[Measure] = MEASURES,
) -> int:
    """Write the snapshot to ``folder`` and return its row count. The previous one is kept until the write completes.

    Read in path order, the files are sorted by key. File boundaries come from per-city row counts rather than
    Spark's sampled range boundaries, and ``loaded_at`` is excluded, so identical facts produce identical files.
    Rows are assigned to files by each file's first city, so the facts are shuffled once for any number of cities.
    """
    observations = facts.select(*observation_schema(measures).names)
    city_offsets, total_rows = with_rows_before_and_total(
        observations.groupBy("city_id").count(), ["city_id"]
    )
    writer = observations.write
    if total_rows:
        rows_per_file = max(min_rows_per_file, total_rows // MAX_FILES + 1)
        num_files = total_rows // rows_per_file + 1
        has_city_id = F.col("city_id").isNotNull()
        parts = city_offsets.filter(has_city_id).groupBy(
            F.expr(f"int(rows_before div {rows_per_file})").alias("part")
        )
        lower_bounds = stage(
            parts.agg(F.min("city_id").alias("city_id")).select("city_id", "part")
        )
        writer = (
            with_range_label(observations.filter(has_city_id), lower_bounds, num_files)
            .repartitionById(
                min(num_files, max(_UNBUFFERED_TASKS, total_rows // _ROWS_PER_TASK)),
                "part",
            )
            .withColumn("part", F.lpad("part", len(str(MAX_FILES)), "0"))
            .sortWithinPartitions("part", *KEY)
            .write.partitionBy("part")
        )
    Journal(facts.sparkSession, f"{folder}/{_DATASET}").replace(
        writer.options(**_DIALECT).csv
    )
    return total_rows


def has_export(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete snapshot, after recovering any interrupted commit."""
    Journal(spark, f"{folder}/{_DATASET}").recover()
    return Location(spark, f"{folder}/{_DATASET}/_SUCCESS").exists()


def _with_position(text: DataFrame) -> DataFrame:
    """Add a global ``position`` in path order: the file's offset plus the row number. Files must be read unsplit."""
    df = text.withColumn("_file", F.col("_metadata.file_path"))
    file_offsets = with_rows_before(df.groupBy("_file").count(), ["_file"])
    row_number = F.row_number().over(
        Window.partitionBy("rows_before").orderBy("_serial")
    )
    with_offsets = df.withColumn("_serial", F.monotonically_increasing_id()).join(
        file_offsets, "_file"
    )
    return with_offsets.withColumn("position", F.col("rows_before") + row_number)


def read_export(
    spark: SparkSession,
    folder: str,
    numbered: bool = False,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Read a ``write_export`` snapshot, matching columns by name. If ``numbered``, add each row's ``position``."""
    reader = spark.read.options(
        **_DIALECT, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    raw_df = reader.csv(f"{folder}/{_DATASET}", recursiveFileLookup=True)
    schema = (
        build_schema(build_schema(position=LONG), observation_schema(measures))
        if numbered
        else observation_schema(measures)
    )
    # The CSV reader parses a quoted empty ID as null, but IDs are never null.
    return conform_to_schema(
        _with_position(raw_df) if numbered else raw_df, schema
    ).fillna({"city_id": ""})


def parse_snapshot(
    lines: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Parse and validate lines of possibly hand-edited CSV files, using each file's own header.

    Every data line gets a ``status``: 'bad_shape' (its fields do not match the header), 'bad_key',
    'bad_measure' or 'ok'. The typed key and measure columns are valid only when the status is 'ok'.
    """
    header_fields = parse_csv_fields(F.col("header"))
    columns = observation_schema(measures).names
    optional_columns = {measure.name for measure in measures if not measure.required}
    headers = (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header"),
        )
        .select(
            "file_name",
            "header_no",
            F.array_size(header_fields).alias("width"),
            F.transform(
                F.lit(columns), lambda name: F.array_position(header_fields, name)
            ).alias("places"),
        )
    )
    field_indexes = {
        name: F.col("places")[index].cast("int") - 1
        for index, name in enumerate(columns)
    }
    has_required_columns = (
        F.least(
            *(
                idx
                for name, idx in field_indexes.items()
                if name not in optional_columns
            )
        )
        >= 0
    )
    matches_header = (F.array_size("fields") == F.col("width")) & has_required_columns
    raw_columns = {
        name: F.coalesce(F.get("fields", idx), F.lit(""))
        for name, idx in field_indexes.items()
    }
    status = (
        F.when(~matches_header.eqNullSafe(True), "bad_shape")
        .when((F.col("city_id") == "") | F.col("observed_date").isNull(), "bad_key")
        .when(
            ~F.least(*(is_csv_number(F.col(name)) for name in columns[len(KEY) :])),
            "bad_measure",
        )
        .otherwise("ok")
    )
    measure_cols = [
        F.nullif(F.col(name), F.lit("")).try_cast("double").alias(name)
        for name in columns[len(KEY) :]
    ]
    return (
        join_lookup(lines, headers, ["file_name"])
        .filter("line_no > header_no")
        .select("*", evaluate_once(parse_csv_fields(F.col("line"))).alias("fields"))
        .withColumns(raw_columns)
        .withColumn("observed_date", parse_strict_date("observed_date"))
        .select(*TEXT_LINE.names, status.alias("status"), *KEY, *measure_cols)
    )


def deduplicate_snapshot(parsed_df: DataFrame) -> DataFrame:
    """Return the last valid record for each key of a parsed snapshot, ordered by file name and line number."""
    valid_df = parsed_df.filter("status = 'ok'").drop("line", "status")
    return latest(valid_df, KEY, ["file_name", "line_no"]).drop("line_no")
