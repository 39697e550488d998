"""Live mode: send requests to an external decision service from within Spark tasks."""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    expr,
    struct,
    to_json,
    when,
)

from wardstone.functions import request
from wardstone.functions.text import join_with_commas

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUTHORIZE_CALL = "authorize-use"
VALIDATE_CALL = "validate-query-context"

# HTTP status codes that may indicate a transient failure.
RETRYABLE_STATUS_CODES = (408, 425, 429, 500, 502, 503, 504)

# Takes a request id, a call name and a JSON payload, and returns an HTTP status and a body.
Transport = Callable[[str, str, str], tuple[int, str]]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per call, with capped exponential backoff between attempts."""

    attempts: int = 4
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 8.0

    def pauses(self) -> list[float]:
        """Return the delay in seconds before each attempt."""
        backoff_delays = (
            self.first_pause_seconds * 2**n for n in range(self.attempts - 1)
        )
        return [
            0.0,
            *(min(delay, self.longest_pause_seconds) for delay in backoff_delays),
        ]


@dataclass(frozen=True)
class HttpTransport:
    """Posts each payload to ``<endpoint>/<call name>``.

    A bearer token is read on the executor from the environment variable ``token_variable``, so it
    never appears in a query plan. The request id is sent as the idempotency key, because Spark
    repeats calls when it retries a lost task.
    """

    endpoint: str
    token_variable: str | None = None
    timeout_seconds: float = 120.0

    def __call__(
        self, request_id: str, call_name: str, payload: str
    ) -> tuple[int, str]:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": json.dumps(request_id),
        }
        url = f"{self.endpoint.rstrip('/')}/{call_name}"
        http_request = urllib.request.Request(url, payload.encode(), headers)
        if self.token_variable:
            token = os.environ[self.token_variable]
            http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


def build_call_payloads(requests_df: DataFrame) -> DataFrame:
    """Build the call name and JSON payload for each request, omitting null arguments."""
    is_query = request.is_query()
    has_columns = array_size(array_compact("column_names")) > 0
    arguments = {
        "actor_role": col("actor_role"),
        "columns_csv": when(~is_query & has_columns, join_with_commas("column_names")),
        "consumer_jurisdiction": col("consumer_jurisdiction"),
        "destination_jurisdiction": col("destination.jurisdiction"),
        "destination_system": col("destination.system"),
        "intended_use": request.intended_use(),
        "operation": request.operation(),
        "raw_request_text": when(~is_query, col("description")),
        "sql_text": when(is_query, col("sql_text")),
        "table_name": when(~is_query, col("table_name")),
    }
    call_name = when(is_query, VALIDATE_CALL).otherwise(AUTHORIZE_CALL)
    provided_names = (
        expr(f"nvl2({name}, '{name}', NULL)") for name in sorted(arguments)
    )
    return (
        requests_df.withColumns(arguments)
        .select("request_id", call_name.alias("call_name"), *arguments)
        .distinct()
        .select(
            "request_id",
            "call_name",
            "columns_csv",
            concat_ws(",", *provided_names).alias("argument_names"),
            to_json(struct(*arguments), {"ignoreNullFields": "true"}).alias("payload"),
        )
    )


def send_calls(
    calls_df: DataFrame,
    transport: Transport,
    retry_policy: RetryPolicy | None = None,
    max_concurrency: int = 4,
) -> DataFrame:
    """Send each call and add ``attempts``, ``http_status``, ``body`` and ``error``.

    A call that exhausts its retries produces a row with an ``error``; it doesn't fail the job. Each
    task keeps up to ``max_concurrency`` calls in flight. Every action on the result calls the
    service again, so write it once and read it back.
    """
    delays = (retry_policy or RetryPolicy()).pauses()
    result_schema = pa.schema(
        {
            "attempts": pa.int32(),
            "http_status": pa.int32(),
            "body": "string",
            "error": "string",
        }
    )

    def send_with_retries(call: dict[str, str]) -> dict[str, object]:
        for attempts, delay in enumerate(delays, start=1):
            if delay:
                time.sleep(delay)
            try:
                status, body = transport(
                    call["request_id"], call["call_name"], call["payload"]
                )
                error = f"HTTP {status}" if status >= 400 else None
            except (OSError, HTTPException) as exc:
                status, body, error = None, None, repr(exc)
            if status is not None and status not in RETRYABLE_STATUS_CODES:
                break
        return dict(zip(result_schema.names, (attempts, status, body, error)))

    def send_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = pa.RecordBatch.from_pylist(
            [send_with_retries(call) for call in batch.to_pylist()], result_schema
        )
        return pa.record_batch(
            batch.columns + results.columns, batch.schema.names + result_schema.names
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_concurrency) as pool:
            for batch in batches:
                chunk_size = len(batch) // max_concurrency + 1
                chunks = (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                )
                yield from pool.map(send_batch, chunks)

    return calls_df.select("request_id", "call_name", "payload").mapInArrow(
        send_partition,
        "request_id string, call_name string, payload string, "
        "attempts int, http_status int, body string, error string",
    )
