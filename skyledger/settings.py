"""Library-specific Spark session settings. Defaults do not depend on data volume or cluster size."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value")


@dataclass(frozen=True)
class Setting(Generic[Value]):
    name: str
    default: Value
    parse: Callable[[str], Value]

    def of(self, spark: SparkSession) -> Value:
        raw_value = spark.conf.get(self.name, None)
        return self.default if raw_value is None else self.parse(raw_value)


# Number of days before the archive's values for a date are final.
ARCHIVE_LAG_DAYS = Setting("spark.skyledger.archiveLagDays", 6, int)
# Partition granularity for new fact tables: day, month or year.
FACT_GRAIN = Setting("spark.skyledger.factGrain", "month", str)
# Row count above which a key may be treated as a hot key.
HOT_KEY_ROWS = Setting("spark.skyledger.hotKeyRows", 100_000, int)
# Target on-disk input bytes per task, for steps that set their own parallelism.
TASK_INPUT_BYTES = Setting("spark.skyledger.taskInputBytes", 16 << 20, int)
# Number of streaming state partitions. Fixed for each stream when it first starts.
STATE_PARTITIONS = Setting("spark.skyledger.statePartitions", 16, int)
# As-of date for the named queries, so that reports are reproducible.
TODAY = Setting("spark.skyledger.today", date(2025, 6, 20), date.fromisoformat)
