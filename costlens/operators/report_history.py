"""Both stored reports as of the end of every date in a range, in one plan.

The daily refresh builds Format 1 and Format 2 for one instant.  Rebuilding
history one date at a time would scan two months of metering per date; here
every input is summed per key and day once, and running sums over a date
spine give each date's month-to-date, trailing and prior-month figures (see
:mod:`costlens.operators.history`).  The rows equal what the daily refresh
writes for ``as_of = D 23:59:59.999999``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import end_of_day, parse_date, ts_lit
from costlens.functions.numbers import GIB_BYTES, month_key, percent_change, round_div, round_half_away
from costlens.operators.history import (
    _prior_month_start,
    daily_snapshots,
    resource_daily_snapshots,
    running_sums,
)
from costlens.operators.pricing import DEFAULT_RATE, DEFAULT_RATES
from costlens.operators.reports import REPORT_NUMBER
from costlens.operators.spend import TOTAL_LABEL
from costlens.operators.storage import STORAGE_LABEL

HISTORY_COLUMNS = ["as_of_date", "report", "account_id", "section", "label", "unit",
                   "mtd", "forecast", "prior_month", "change_pct"]
TRAILING_DAYS = 30


def _d(snapshot: Column) -> Column:
    return F.dayofmonth(snapshot).cast("decimal(4,0)")


def _n(snapshot: Column) -> Column:
    return F.dayofmonth(F.last_day(snapshot)).cast("decimal(4,0)")


def active_account_dates(metering: DataFrame, storage: DataFrame, billing: DataFrame,
                         dates: Iterable[dt.date]) -> DataFrame:
    """``(account_id, snapshot_date, in_billing)`` for every account seen in any input by that date."""
    dates = sorted(set(dates))
    first_seen = (
        metering.select("account_id", F.to_date("start_time").alias("d"), F.lit(False).alias("b"))
        .unionByName(storage.select("account_id", F.col("usage_date").alias("d"), F.lit(False).alias("b")))
        .unionByName(billing.select("account_id", F.col("usage_date").alias("d"), F.lit(True).alias("b")))
        .where(F.col("account_id").isNotNull() & F.col("d").isNotNull())
        .groupBy("account_id")
        .agg(F.min("d").alias("first_seen"), F.min(F.when(F.col("b"), F.col("d"))).alias("first_billed"))
    )
    wanted = F.array(*[F.lit(d) for d in dates])
    spine = first_seen.select("account_id", "first_billed", F.explode(wanted).alias("snapshot_date"),
                              "first_seen").where(F.col("first_seen") <= F.col("snapshot_date"))
    in_billing = F.coalesce(F.col("first_billed") <= F.col("snapshot_date"), F.lit(False))
    return spine.select("account_id", "snapshot_date", in_billing.alias("in_billing"))


def storage_history(storage: DataFrame, spine: DataFrame) -> DataFrame:
    """The storage row per (account, date) with storage in the date's month so far or the prior month."""
    days = (
        storage.groupBy("account_id", "database_id", "usage_date").agg(F.max("average_database_bytes").alias("b"))
        .groupBy("account_id", F.col("usage_date").alias("day"))
        .agg(F.sum("b").cast("decimal(30,0)").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    )
    cur = running_sums(days, spine.select("account_id", "snapshot_date"), ["account_id"], ["bytes", "rows"])
    monthly = days.groupBy("account_id", month_key(F.col("day")).alias("mk")).agg(
        F.sum("bytes").alias("prior"), F.sum("rows").alias("prior_rows")
    )
    joined = cur.withColumn("mk", month_key(F.add_months(F.col("snapshot_date"), -1))).join(
        monthly, ["account_id", "mk"], "left"
    )
    has = (F.col("rows") > 0) | F.coalesce(F.col("prior_rows") > 0, F.lit(False))
    s = F.col("snapshot_date")
    c = F.col("bytes")
    p = F.coalesce(F.col("prior"), F.lit(0).cast("decimal(30,0)"))
    return joined.where(has).select(
        "account_id", "snapshot_date",
        round_div(c, F.lit(GIB_BYTES), 3).alias("mtd"),
        round_div(c * _n(s), _d(s) * F.lit(GIB_BYTES), 3).alias("forecast"),
        round_div(p, F.lit(GIB_BYTES), 3).alias("prior_month"),
        percent_change(c * _n(s) - p * _d(s), p * _d(s)).alias("change_pct"),
    )


def spend_history(billing: DataFrame, spine: DataFrame) -> DataFrame:
    """The billed total row per (account, date) for accounts billed by that date."""
    days = billing.dropDuplicates().groupBy("account_id", F.col("usage_date").alias("day")).agg(
        F.sum("usage_in_currency").cast("decimal(28,6)").alias("amount")
    )
    billed = spine.where("in_billing").select("account_id", "snapshot_date")
    mtd = running_sums(days, billed, ["account_id"], ["amount"])
    trailing = running_sums(days, billed, ["account_id"], ["amount"], trailing_days=TRAILING_DAYS).withColumnRenamed(
        "amount", "trailing"
    )
    monthly = days.groupBy("account_id", month_key(F.col("day")).alias("mk")).agg(F.sum("amount").alias("prior"))
    joined = (
        mtd.join(trailing, ["account_id", "snapshot_date"], "inner")
        .withColumn("mk", month_key(F.add_months(F.col("snapshot_date"), -1)))
        .join(monthly, ["account_id", "mk"], "left")
    )
    s = F.col("snapshot_date")
    m = round_half_away(F.col("amount"), 2)
    prior = F.coalesce(F.col("prior"), F.lit(0).cast("decimal(28,6)"))
    days_n = F.lit(TRAILING_DAYS).cast("decimal(4,0)")
    num = m * days_n + F.col("trailing") * (_n(s) - _d(s))
    return joined.select(
        "account_id", "snapshot_date",
        m.alias("mtd"),
        round_div(num, days_n, 2).alias("forecast"),
        round_half_away(prior, 2).alias("prior_month"),
        percent_change(num - prior * days_n, prior * days_n).alias("change_pct"),
    )


def _rows(df: DataFrame, report: str, section: str, label: Column, unit: str) -> DataFrame:
    return df.select(
        F.col("snapshot_date").alias("as_of_date"), F.lit(report).alias("report"), "account_id",
        F.lit(section).alias("section"), label.alias("label"), F.lit(unit).alias("unit"),
        *[F.col(c).cast(REPORT_NUMBER).alias(c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )


def _until(metering: DataFrame, storage: DataFrame, billing: DataFrame, last: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of each input up to the end of a day."""
    return (metering.where(F.col("start_time") <= ts_lit(end_of_day(last))), storage.where(F.col("usage_date") <= F.lit(last)),
            billing.where(F.col("usage_date") <= F.lit(last)))


def _compute_and_storage(spine: DataFrame, metering: DataFrame, storage: DataFrame, billing: DataFrame, dates: list[dt.date],
                         rates: Mapping[str, float], default_rate: float) -> tuple[DataFrame, DataFrame]:
    """The compute row and the storage row of every account and date in ``spine``."""
    first, last, keys = dates[0], dates[-1], ["account_id", "snapshot_date"]
    trend = daily_snapshots(metering, billing, first, last, rates, default_rate).where(
        F.col("snapshot_date").isin(dates)).withColumn("has", F.lit(True))
    compute_rows = spine.join(trend, keys, "left").select(
        *keys,
        *[F.when(F.col("has"), F.col(c)).when(F.col("in_billing"), F.lit(0)).alias(c)
          for c in ("mtd", "forecast", "prior_month")],
        "change_pct",
    )
    st = storage_history(storage.where(F.col("usage_date") >= F.lit(_prior_month_start(first))), spine)
    storage_rows = spine.join(st.withColumn("has", F.lit(True)), keys, "left").select(
        *keys, *[F.when(F.col("has"), F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("mtd", "forecast", "prior_month")],
        "change_pct",
    )
    return compute_rows, storage_rows


def account_report_history(metering: DataFrame, storage: DataFrame, billing: DataFrame, dates: Iterable[dt.date],
                           rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Format 1 rows as of the end of each of ``dates``."""
    dates = sorted({parse_date(d) for d in dates})
    metering, storage, billing = _until(metering, storage, billing, dates[-1])
    spine = active_account_dates(metering, storage, billing, dates)
    compute_rows, storage_rows = _compute_and_storage(spine, metering, storage, billing, dates, rates, default_rate)
    return _rows(compute_rows, "account", "compute", F.col("account_id"), "currency").unionByName(
        _rows(storage_rows, "account", "storage", F.lit(STORAGE_LABEL), "gib")).select(*HISTORY_COLUMNS)


def report_history(metering: DataFrame, storage: DataFrame, billing: DataFrame, dates: Iterable[dt.date],
                   rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Format 1 and Format 2 rows as of the end of each of ``dates``."""
    dates = sorted({parse_date(d) for d in dates})
    first, last = dates[0], dates[-1]
    wanted = F.col("snapshot_date").isin(dates)
    metering, storage, billing = _until(metering, storage, billing, last)
    spine = active_account_dates(metering, storage, billing, dates)
    keys = ["account_id", "snapshot_date"]
    compute_rows, storage_rows = _compute_and_storage(spine, metering, storage, billing, dates, rates, default_rate)
    trailing_floor = _prior_month_start(first) - dt.timedelta(days=TRAILING_DAYS)
    sp = spend_history(billing.where(F.col("usage_date") >= F.lit(trailing_floor)), spine)
    total_rows = spine.join(sp.withColumn("has", F.lit(True)), keys, "left").select(
        *keys, *[F.when(F.col("has"), F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("mtd", "forecast", "prior_month")],
        "change_pct",
    )
    resources = resource_daily_snapshots(metering, billing, first, last, rates, default_rate).where(wanted)

    return (
        _rows(compute_rows, "account", "compute", F.col("account_id"), "currency")
        .unionByName(_rows(storage_rows, "account", "storage", F.lit(STORAGE_LABEL), "gib"))
        .unionByName(_rows(total_rows, "resource", "total", F.lit(TOTAL_LABEL), "currency"))
        .unionByName(_rows(resources, "resource", "compute", F.col("name"), "currency"))
        .unionByName(_rows(storage_rows, "resource", "storage", F.lit(STORAGE_LABEL), "gib"))
        .select(*HISTORY_COLUMNS)
    )
