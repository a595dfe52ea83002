"""Weather archive source: the retry policy and replay of recorded responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import has_top_level_key, evaluate_once
from skyledger.operators.joins import repartition_by_key
from skyledger.schema import REQUEST_KEY


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit, timeout and exponential backoff for requests. The delay doubles after each failed attempt."""

    max_attempts: int = 4
    first_wait_seconds: int = 2
    timeout_seconds: float = 30.0

    def waited_before(self, attempt: int) -> int:
        """Return the cumulative backoff in seconds before the given attempt."""
        return self.first_wait_seconds * (2 ** (attempt - 1) - 1)


class Archive(Protocol):
    """Archive client interface. Errors are returned as values, so one city's failure never blocks the others."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return each request with its ``attempts``, ``waited_seconds``, and a ``payload`` or the last ``error``."""


@dataclass(frozen=True)
class RecordedArchive:
    """Replays a table of recorded responses, one per attempt. A missing attempt is treated as a timeout."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def outcomes(self) -> DataFrame:
        """Return the outcome of every recorded request: its first successful response or its last error."""
        return self._retried(self._attempts(), list(REQUEST_KEY))

    def fetch(self, requests: DataFrame) -> DataFrame:
        joined = repartition_by_key(requests, REQUEST_KEY).join(
            self._attempts().hint("merge"), list(REQUEST_KEY), "left"
        )
        return self._retried(joined, requests.columns)

    def _attempts(self) -> DataFrame:
        """Pivot the responses to one row per request, with the status and unparsed body of each attempt."""
        status, agg_exprs = F.col("http_status"), []
        for attempt in range(1, self.policy.max_attempts + 1):
            is_attempt = F.col("attempt") == attempt
            agg_exprs.append(
                F.max(F.when(is_attempt, status)).alias(f"status_{attempt}")
            )
            agg_exprs.append(
                F.max(F.when(is_attempt & (status == 200), F.col("body"))).alias(
                    f"body_{attempt}"
                )
            )
        return self.responses.groupBy(*REQUEST_KEY).agg(*agg_exprs)

    def _retried(
        self, attempts: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        """Evaluate each request's attempts in order, short-circuiting so no body after the first success is parsed."""

        def build_outcome(attempt: int, error: str | None = None) -> Column:
            return F.struct(
                F.lit(attempt).alias("attempts"),
                F.lit(self.policy.waited_before(attempt)).alias("waited_seconds"),
                F.when(F.lit(error is None), F.col(f"body_{attempt}")).alias("payload"),
                F.lit(error).cast("string").alias("error"),
            )

        def has_daily(attempt: int) -> Column:
            return has_top_level_key(F.col(f"body_{attempt}"), "daily")

        def build_final_outcome(is_valid: Column) -> Column:
            return (
                F.when(status.isNull(), build_outcome(last, "timeout"))
                .when(status != 200, build_outcome(last, "http_error"))
                .when(is_valid.isNull(), build_outcome(last, "bad_json"))
                .when(~is_valid, build_outcome(last, "no_daily"))
                .otherwise(build_outcome(last))
            )

        last = self.policy.max_attempts
        status = F.col(f"status_{last}")
        early_successes = (
            F.when(has_daily(attempt), build_outcome(attempt))
            for attempt in range(1, last)
        )
        outcome = F.coalesce(
            *early_successes,
            F.get(F.transform(F.array(has_daily(last)), build_final_outcome), 0),
        )
        return attempts.select(
            *passthrough_columns, evaluate_once(outcome).alias("outcome")
        ).select(*passthrough_columns, "outcome.*")
