"""The chat renderer as a stream: each request is taken in once, in arrival order.

The stream keeps the request_ids that it has seen as keyed state, so the work for a
micro-batch depends on its own size and not on how many requests were ever stored.
Of several deliveries in one micro-batch the earliest counts.  Every micro-batch
writes a folder of its own; one replayed after a failure replaces what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from costlens.operators.batches import handle_report_batches
from costlens.sources.storage_paths import default_warehouse, path_exists
from costlens.sources.tables import REPORT_REQUESTS
from costlens.streaming.metering_stream import run_to_completion
from costlens.streaming.sources import read_export_stream

OUTBOX_SCHEMA = "request_id string, status int, digest string, slack_payload string, teams_payload string"


def _first_delivery(key: tuple, frames: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The earliest delivery of a request that was not seen before; ties go to the smallest body, then account, NULL first."""
    rows = pd.concat(list(frames))
    if not state.exists:
        state.update((True,))
        yield rows.sort_values(["received_at", "body", "account_id"], na_position="first").iloc[:1]


def first_deliveries_stream(requests: DataFrame) -> DataFrame:
    """Each request of a stream once, however often and however late it is delivered again."""
    return requests.groupBy("request_id").applyInPandasWithState(
        _first_delivery, REPORT_REQUESTS, "seen boolean", "append", "NoTimeout")


def _take_in(spark: SparkSession, data_dir: str, warehouse: str | None, name: str, schema, handle: Callable[[DataFrame], DataFrame],
             max_files_per_trigger: int | None, location: str | None) -> DataFrame:
    base = os.path.join(warehouse or default_warehouse(spark, data_dir), "streams", name)
    table = os.path.join(base, "rows")
    stream = first_deliveries_stream(read_export_stream(spark, data_dir, "report_requests", max_files_per_trigger, location))

    def apply(batch: DataFrame, batch_id: int) -> None:
        handle(batch).write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    run_to_completion(stream, apply, os.path.join(base, "_checkpoint"))
    return spark.read.schema(schema).parquet(table).drop("batch_id") if path_exists(spark, table) else spark.createDataFrame([], schema)


def ingest_report_requests_stream(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                                  max_files_per_trigger: int | None = None, location: str | None = None) -> DataFrame:
    """Take requests in once each from the stream; returns the stored requests."""
    return _take_in(spark, data_dir, warehouse, "report_requests", REPORT_REQUESTS, lambda batch: batch, max_files_per_trigger, location)


def streaming_request_status(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             max_files_per_trigger: int | None = None, location: str | None = None) -> DataFrame:
    """Status, digest and payloads for each request as it arrives, once per request_id."""
    return _take_in(spark, data_dir, warehouse, "request_status", OUTBOX_SCHEMA, handle_report_batches, max_files_per_trigger, location)
