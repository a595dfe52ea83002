"""Keyed Parquet tables with idempotent writes. Each table supports one writer at a time.

Writes are copy-on-write: new keys are appended, and only the files that contain updated keys are rewritten.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.dates import date_block_and_mask, utc_date
from skyledger.operators.joins import split_by_bloom_filter
from skyledger.operators.keyed import conform_to_schema, empty, latest, union_by_name
from skyledger.schema import DATE, TIMESTAMP, build_schema
from skyledger.storage.files import Location
from skyledger.storage.journal import ALL_PATHS, Journal, Version
from skyledger.storage.scratch import stage
from skyledger.storage.sizing import (
    estimate_input_bytes,
    estimate_num_splits,
    with_concurrent_writers,
)

# Open output files are buffered in memory, so input splits are coalesced only up to this size.
FILL_TASK_BYTES = 256 << 20

_NUMERIC_CONVERTERS = {
    DATE: (F.unix_date, F.date_from_unix_date),
    TIMESTAMP: (F.unix_micros, F.timestamp_micros),
}

PartitionGranularity = Literal["day", "month", "year"]


def detect_partition_granularity(
    spark: SparkSession, path: str
) -> PartitionGranularity | None:
    """Return the partition granularity of the table at ``path``, or ``None`` if it has no partitions."""
    partition_columns = {
        name.partition("=")[0] for name in Location(spark, path).names()
    }
    return next(
        (
            grain
            for grain in get_args(PartitionGranularity)
            if f"{grain}_from" in partition_columns
        ),
        None,
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by the day, month or year of a time column.

    If the table has both a ``key`` and a ``time_column``, rows with the same key must have the same time value.
    Columns missing from older files are read as null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    grain: PartitionGranularity = "month"

    def __post_init__(self) -> None:
        if self.grain not in get_args(PartitionGranularity):
            raise ValueError(f"a table cannot be partitioned by {self.grain!r}")

    def exists(self) -> bool:
        """Return whether any write has been committed to this table."""
        folder = Location(self.spark, self.path)
        return (folder / "_SUCCESS").exists() or any(
            not name.startswith(("_", ".")) for name in folder.names()
        )

    def version(self) -> Version:
        return self._journal.version()

    def read(self) -> DataFrame:
        """Read all rows. A missing table is returned as an empty DataFrame with the declared schema."""
        return self._scan(ALL_PATHS if self.exists() else ()).drop(self._partition)

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that overlap ``df``, filtered to its time range."""
        pruned_df = self._near(df)
        return (
            empty(self.spark, self.schema)
            if pruned_df is None
            else pruned_df.drop(self._partition)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing data is kept until the new data is fully written."""
        self.recover()
        self._commit(self._laid_out(df), ALL_PATHS)

    def fill(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` read directly from files. Unlike ``replace``, large inputs skip the shuffle.

        Each task writes one file per partition, so small inputs and daily partitioned tables are still shuffled.
        """
        num_splits = estimate_num_splits(df)
        if num_splits == 1 or self.grain == "day":
            self.replace(df)
            return
        self.recover()
        num_tasks = min(
            num_splits,
            max(
                self.spark.sparkContext.defaultParallelism,
                estimate_input_bytes(df) // FILL_TASK_BYTES + 1,
            ),
        )
        with with_concurrent_writers(
            self._laid_out(df, rebalance=False).coalesce(num_tasks)
        ) as output_df:
            self._commit(output_df, ALL_PATHS)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df``. Disable ``rebalance`` to skip the shuffle for large, evenly distributed inputs."""
        self.recover()
        self._commit(self._laid_out(df, rebalance))

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. ``df`` must not contain duplicate keys."""
        self.recover()
        if self.exists():
            df = conform_to_schema(stage(df), self.schema)
            df = df.join(self.read_periods_of(df), list(self.key), "left_anti")
        self.append(df)

    def upsert(self, df: DataFrame, newest_by: Sequence[str] = ()) -> DataFrame:
        """Insert new keys and replace the entire row for existing ones. ``df`` must not contain duplicate keys.

        With ``newest_by``, an existing row is kept if it is greater in those columns. Returns the staged input.
        """
        self.recover()
        df = stage(df)
        incoming_df = conform_to_schema(df, self.schema)
        files = self._files_holding(incoming_df, self.key)
        self._commit(
            (
                self._merged(self._scan(files), incoming_df, newest_by)
                if files
                else self._laid_out(df)
            ),
            files,
        )
        return df

    def exchange(self, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """In a single commit, delete rows that match ``deletes_df`` on all its columns and append ``inserts_df``."""
        self.recover()
        files = self._files_holding(deletes_df, deletes_df.columns)
        retained_df = self._scan(files)
        if files:
            candidates_df, unmatched_df = split_by_bloom_filter(
                retained_df, deletes_df, deletes_df.columns
            )
            retained_df = union_by_name(
                [
                    unmatched_df,
                    _null_safe_join(
                        candidates_df, deletes_df, deletes_df.columns, "left_anti"
                    ),
                ]
            )
        self._commit(
            self._laid_out(
                union_by_name([retained_df, conform_to_schema(inserts_df, self.schema)])
            ),
            files,
        )

    def recover(self) -> None:
        """Complete any commit that a previous writer staged but did not publish. Every write calls this first."""
        self._journal.recover()

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path)

    @property
    def _partition(self) -> str:
        """The name of the partition column, which holds the start date of each row's period."""
        return f"{self.grain}_from"

    def _near(self, df: DataFrame) -> DataFrame | None:
        """Scan the table, pruned to the partitions and time range of ``df``. Return ``None`` if nothing overlaps."""
        if not self.exists():
            return None
        if not self.time_column:
            return self._scan(ALL_PATHS)
        time_col = F.col(self.time_column)
        # Collect times as epoch numbers: a Python datetime would be ambiguous when daylight saving time ends.
        encode, decode = _NUMERIC_CONVERTERS[self.schema[self.time_column].dataType]
        # Safe to collect: the number of periods is bounded by the date range, not the row count.
        time_stats = df.agg(
            F.collect_set(self._period()),
            encode(F.min(time_col)),
            encode(F.max(time_col)),
        )
        periods, min_time, max_time = time_stats.first()
        # Pass explicit partition paths to avoid listing files in the other partitions.
        partitions = {f"{self._partition}={period}" for period in periods} & {
            *Location(self.spark, self.path).names()
        }
        return (
            self._scan(partitions).filter(
                time_col.between(decode(F.lit(min_time)), decode(F.lit(max_time)))
            )
            if partitions
            else None
        )

    def _files_holding(self, df: DataFrame, join_keys: Sequence[str]) -> list[str]:
        """Return the relative paths of the files containing a row that matches ``df`` on ``join_keys``."""
        pruned_df = self._near(df)
        if pruned_df is None:
            return []
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 if self.time_column else -1
        ).alias("_file")
        existing_df = pruned_df.select(*join_keys, relative_path)
        if (
            self.time_column in join_keys
            and self.schema[self.time_column].dataType == DATE
        ):
            matched_df = _find_files_by_day_mask(
                existing_df, df.select(*join_keys), self.time_column
            )
        else:
            matched_df = _null_safe_join(existing_df, df, join_keys, "left_semi")
        return matched_df.agg(F.collect_set("_file")).first()[0]

    def _merged(
        self, existing_df: DataFrame, incoming_df: DataFrame, newest_by: Sequence[str]
    ) -> DataFrame:
        """Keep the latest row per key, using one range shuffle to deduplicate and cluster by partition and key."""
        combined_df = union_by_name(
            [existing_df, incoming_df.withColumn("_incoming", F.lit(True))]
        )
        dedup_keys = list(self.key)
        if self.time_column:
            combined_df = combined_df.withColumn(self._partition, self._period())
            dedup_keys = [self._partition, *dedup_keys]
        return latest(
            combined_df.repartitionByRange(*dedup_keys),
            dedup_keys,
            [*newest_by, "_incoming"],
        ).drop("_incoming")

    def _period(self) -> Column:
        is_timestamp = self.schema[self.time_column].dataType == TIMESTAMP
        date_col = (
            utc_date(self.time_column) if is_timestamp else F.col(self.time_column)
        )
        return date_col if self.grain == "day" else F.trunc(date_col, self.grain)

    def _laid_out(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Apply the schema and add the partition column. Rebalancing merges small partitions and splits large ones."""
        partition_cols = {self._partition: self._period()} if self.time_column else {}
        df = conform_to_schema(df, self.schema).withColumns(partition_cols)
        return df.hint("rebalance", *partition_cols) if rebalance else df

    def _commit(self, output_df: DataFrame, replaced_paths: Sequence[str] = ()) -> None:
        writer = (
            output_df.write.partitionBy(self._partition)
            if self.time_column
            else output_df.write
        )
        self._journal.commit(writer.parquet, replaced_paths)

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read the given folders or files of the table, including the partition column."""
        schema = (
            build_schema(self.schema, **{self._partition: DATE})
            if self.time_column
            else self.schema
        )
        paths = [
            f"{self.path}/{relative_path}" for relative_path in sorted(relative_paths)
        ]
        if not paths:
            return empty(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on ``join_keys``."""
    right_keys = right_df.select(
        *(F.col(name).alias(f"_their_{name}") for name in join_keys)
    )
    return left_df.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_their_{name}")) for name in join_keys],
        how,
    )


def _find_files_by_day_mask(
    existing_df: DataFrame, keys_df: DataFrame, date_column: str
) -> DataFrame:
    """Find the ``_file`` of existing rows that match ``keys_df``. Both sides are shuffled as 64-day bitmasks."""
    block, bit = date_block_and_mask(F.col(date_column).cast("date"))
    other_keys = keys_df.drop(date_column).columns

    def build_bitmasks(
        df: DataFrame, mask_column: str, *extra_columns: str
    ) -> DataFrame:
        masks_df = df.groupBy(
            *other_keys, block.alias(date_column), *extra_columns
        ).agg(F.bit_or(bit).alias(mask_column))
        return masks_df.select(
            F.struct(*other_keys, date_column).alias("_block"),
            mask_column,
            *extra_columns,
        )

    joined_df = build_bitmasks(existing_df, "_ours", "_file").join(
        build_bitmasks(keys_df, "_theirs").hint("merge"), "_block"
    )
    return joined_df.filter("(_ours & _theirs) != 0")
