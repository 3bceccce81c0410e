"""The usage exports this library reads, with their declared schemas.

Every reader passes an explicit schema (no inference), so a malformed file
fails loudly instead of silently changing column types, and Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costlens.sources import day_tables
from costlens.sources.storage_paths import path_exists

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("edition", T.StringType()),
    T.StructField("created_on", T.TimestampNTZType()),
    T.StructField("deleted_on", T.TimestampNTZType()),
    T.StructField("comment", T.StringType()),
])

METERING_HISTORY = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("credits_used_compute", T.DecimalType(18, 6)),
    T.StructField("credits_used_cloud_services", T.DecimalType(18, 6)),
    T.StructField("credits_used", T.DecimalType(18, 6)),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

STORAGE_USAGE_DAILY = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("deleted", T.TimestampNTZType()),
    T.StructField("average_database_bytes", T.DecimalType(24, 0)),
    T.StructField("average_failsafe_bytes", T.DecimalType(24, 0)),
])

CURRENCY_USAGE_DAILY = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("contract_number", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("service_level", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("usage", T.DecimalType(38, 9)),
    T.StructField("usage_in_currency", T.DecimalType(18, 6)),
    T.StructField("balance_source", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

BUDGETS = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("monthly_amount", T.DecimalType(18, 2)),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "metering_history": METERING_HISTORY,
    "storage_usage_daily": STORAGE_USAGE_DAILY,
    "currency_usage_daily": CURRENCY_USAGE_DAILY,
    "report_requests": REPORT_REQUESTS,
    "budgets": BUDGETS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where an export lives: ``<dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class UsageTables:
    """Lazy DataFrames over one folder of exports; nothing is read until an action."""

    accounts: DataFrame
    metering: DataFrame
    storage: DataFrame
    billing: DataFrame
    requests: DataFrame
    first_seen: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "UsageTables":
        return cls(
            accounts=read_table(spark, data_dir, "accounts"),
            metering=read_table(spark, data_dir, "metering_history"),
            storage=read_table(spark, data_dir, "storage_usage_daily"),
            billing=read_table(spark, data_dir, "currency_usage_daily"),
            requests=read_table(spark, data_dir, "report_requests"),
        )

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: str, exports_dir: str) -> "UsageTables":
        """Usage tables maintained by the ingestion and merge jobs under ``warehouse``.

        Metering comes from the merged table when it exists (so it is not merged
        again), else from the ingested rows; storage and billing are the
        ingested tables; accounts and requests are read from ``exports_dir``;
        the maintained first-seen table lists the accounts.
        """
        merged = os.path.join(warehouse, "metering_merged")
        metering_path = merged if day_tables.exists(spark, merged) else os.path.join(warehouse, "metering_history")
        first_seen = os.path.join(warehouse, "account_first_seen")

        def stored(path: str, name: str) -> DataFrame:
            return day_tables.read_days(spark, path, SCHEMAS[name]).select(*[f.name for f in SCHEMAS[name].fields])

        return cls(
            accounts=read_table(spark, exports_dir, "accounts"),
            metering=stored(metering_path, "metering_history"),
            storage=stored(os.path.join(warehouse, "storage_usage_daily"), "storage_usage_daily"),
            billing=stored(os.path.join(warehouse, "currency_usage_daily"), "currency_usage_daily"),
            requests=read_table(spark, exports_dir, "report_requests"),
            first_seen=spark.read.parquet(first_seen) if path_exists(spark, first_seen) else None,
        )
