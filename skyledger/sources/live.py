"""HTTP client for the live archive. Requests run on the executors."""

import json
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schema import FETCH_OUTCOME, REQUEST_KEY, build_schema
from skyledger.session import register_pickle_by_value
from skyledger.sources.archive import RetryPolicy

# Number of requests retried together. Their responses are buffered in memory until the whole batch completes.
REQUEST_BATCH_SIZE = 1000


def http_get(url: str, timeout: float) -> bytes:
    with urlopen(
        Request(url, headers={"User-Agent": "skyledger"}), timeout=timeout
    ) as response:
        return response.read()


def _reject_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


@dataclass(frozen=True)
class LiveArchive:
    """Sends each request's ``query`` to ``url``, with at most ``tasks * requests_per_task`` concurrent requests.

    Each task sends a batch of requests, backs off once, then retries the failures, so a slow city does not
    hold a connection during backoff. The result is lazy: materialize it before reusing it.
    """

    url: str
    tasks: int = 4
    requests_per_task: int = 2
    policy: RetryPolicy = RetryPolicy()
    get: Callable[[str, float], bytes] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame) -> DataFrame:
        register_pickle_by_value()
        repartitioned_df = requests.repartition(self.tasks, *REQUEST_KEY)
        return repartitioned_df.mapInArrow(
            self._fetch_partition, build_schema(requests.schema, FETCH_OUTCOME)
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        outcome_schema = to_arrow_schema(FETCH_OUTCOME)
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, REQUEST_BATCH_SIZE):
                    request_batch = batch.slice(start, REQUEST_BATCH_SIZE)
                    outcomes = self.settle(request_batch["query"].to_pylist(), pool)
                    outcome_batch = pa.RecordBatch.from_pylist(outcomes, outcome_schema)
                    column_names = request_batch.schema.names + outcome_schema.names
                    yield pa.RecordBatch.from_arrays(
                        request_batch.columns + outcome_batch.columns, column_names
                    )

    def settle(self, queries: list[str], pool: Executor) -> list[dict]:
        """Send a batch of queries, retrying each until it succeeds or reaches the attempt limit."""
        outcomes: list[dict] = [{} for _ in queries]
        pending = list(zip(queries, outcomes))
        for attempt in range(1, self.policy.max_attempts + 1):
            total_backoff = self.policy.waited_before(attempt)
            if attempt > 1:
                # Add jitter so that tasks do not all retry at the same time.
                self.sleep(
                    (total_backoff - self.policy.waited_before(attempt - 1))
                    * random.uniform(1.0, 1.25)
                )
            responses = pool.map(self._ask, [query for query, _ in pending])
            for (_, outcome), (payload, error) in zip(pending, responses):
                outcome.update(
                    attempts=attempt,
                    waited_seconds=total_backoff,
                    payload=payload,
                    error=error,
                )
            pending = [
                (query, outcome) for query, outcome in pending if outcome["error"]
            ]
            if not pending:
                break
        return outcomes

    def _ask(self, query: str) -> tuple[str | None, str | None]:
        """Send one request and return ``(payload, None)`` on success or ``(None, error_type)`` on failure."""
        try:
            body = self.get(f"{self.url}?{query}", self.policy.timeout_seconds)
        except HTTPError:
            return None, "http_error"
        except (OSError, HTTPException) as exc:
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            return None, "timeout" if timed_out else "connection_error"
        try:
            text = body.decode("utf-8")
            document = json.loads(text, parse_constant=_reject_json_constant)
        except (ValueError, RecursionError):
            return None, "bad_json"
        if not isinstance(document, dict):
            return None, "bad_json"
        return (text, None) if "daily" in document else (None, "no_daily")
