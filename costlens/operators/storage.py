"""Storage usage: month-to-date byte-days, run-rate forecast and prior month.

Storage figures sum the daily *average* bytes of every database over days,
so a "GB" figure is GiB-days (a database holding 1 GiB all month reads 30).
Bytes are summed first and divided by 2^30 once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import GIB_BYTES, percent_change, round_div, small_int

STORAGE_LABEL = "DATABASE_BYTES(GB)"


def storage_days(storage: DataFrame, first, last, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (account, database, day) between two dates, repeated copies once.

    Rows sharing (database_id, usage_date) are identical copies, so grouping on
    them with ``max`` keeps the one value; the aggregate stays hash-based.
    """
    rows = storage.where((F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") <= F.lit(last)))
    aggs = [F.max("average_database_bytes").alias("bytes")] + [F.max(c).alias(c) for c in extra]
    return rows.groupBy("account_id", "database_id", "usage_date").agg(*aggs)


def storage_window_sums(storage: DataFrame, p: Period, keys=("account_id",)) -> DataFrame:
    """Current-period and prior-month byte sums per key, one pass over both windows."""
    days = storage_days(storage, p.prior_start, p.as_of_date)
    is_current = F.col("usage_date") >= F.lit(p.month_start)
    zero = F.lit(0).cast("decimal(24,0)")
    return days.groupBy(*keys).agg(
        F.sum(F.when(is_current, F.col("bytes")).otherwise(zero)).alias("cur_bytes"),
        F.sum(F.when(~is_current, F.col("bytes")).otherwise(zero)).alias("prior_bytes"),
    )


def storage_forecast(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date byte-days per account and the run-rate month-end forecast."""
    p = Period.of(as_of)
    days = storage_days(storage, p.month_start, p.as_of_date)
    sums = days.groupBy("account_id").agg(F.sum("bytes").alias("mtd"))
    return sums.select(
        "account_id",
        F.col("mtd").cast("decimal(38,0)").alias("mtd_bytes"),
        round_div(F.col("mtd") * small_int(p.n), small_int(p.d), 6, scale=0).alias("forecast_bytes"),
    )


def storage_prior_month(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Byte-days per account over the previous calendar month and its number of days."""
    p = Period.of(as_of)
    days = storage_days(storage, p.prior_start, p.prior_end)
    sums = days.groupBy("account_id").agg(
        F.sum("bytes").alias("prior"), F.countDistinct("usage_date").alias("prior_days")
    )
    return sums.select(
        "account_id",
        F.col("prior").cast("decimal(38,0)").alias("prior_bytes"),
        F.col("prior_days").cast("int").alias("prior_days"),
    )


def gib_trend_columns(cur: Column, prior: Column, p: Period) -> list[Column]:
    """mtd, forecast and prior in GiB-days (3 places) and the percent change (1 place)."""
    return [
        round_div(cur, F.lit(GIB_BYTES), 3, scale=0).alias("mtd"),
        round_div(cur * small_int(p.n), F.lit(p.d * GIB_BYTES), 3, scale=0).alias("forecast"),
        round_div(prior, F.lit(GIB_BYTES), 3, scale=0).alias("prior_month"),
        percent_change(cur * small_int(p.n) - prior * small_int(p.d), prior * small_int(p.d), scale=0).alias("change_pct"),
    ]


def storage_trend(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ``DATABASE_BYTES(GB)`` report row per account; storage is never priced."""
    p = Period.of(as_of)
    sums = storage_window_sums(storage, p)
    return sums.select(
        "account_id",
        F.lit(STORAGE_LABEL).alias("label"),
        *gib_trend_columns(F.col("cur_bytes"), F.col("prior_bytes"), p),
    )


def _database_sums(storage: DataFrame, p: Period) -> DataFrame:
    """Byte-days of the current and the prior month per database, named by its latest day up to ``as_of``.

    A database in the output has a row in one of the two windows, so its
    latest day up to ``as_of`` lies inside them; the window scan suffices.
    """
    days = storage_days(storage, p.prior_start, p.as_of_date, extra=("database_name",))
    is_current = F.col("usage_date") >= F.lit(p.month_start)
    zero = F.lit(0).cast("decimal(24,0)")
    return days.groupBy("account_id", "database_id").agg(
        F.sum(F.when(is_current, F.col("bytes")).otherwise(zero)).alias("cur_bytes"),
        F.sum(F.when(~is_current, F.col("bytes")).otherwise(zero)).alias("prior_bytes"),
        F.max(F.struct("usage_date", "database_name"))["database_name"].alias("database_name"),
    )


def storage_by_database_trend(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The storage trend per database, named by its latest day up to ``as_of``."""
    p = Period.of(as_of)
    return _database_sums(storage, p).select(
        "account_id",
        "database_id",
        "database_name",
        *gib_trend_columns(F.col("cur_bytes"), F.col("prior_bytes"), p),
    )


def storage_growth_outliers(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Databases whose month-end forecast lies above the prior month, fastest growth first per account.

    Databases without a prior month lead, by size; the others follow by percent
    change.  The ranking compares exact ratios, not rounded figures.
    """
    p = Period.of(as_of)
    cur, prior = F.col("cur_bytes").cast("decimal(28,0)"), F.col("prior_bytes").cast("decimal(28,0)")
    more = cur * small_int(p.n) - prior * small_int(p.d)
    # The quotient cur / prior as its whole part and two groups of nine decimals.
    shift = F.lit(10**9).cast("decimal(10,0)")
    divide = lambda n: F.when(prior > 0, F.call_function("div", n, prior))
    first_rest = F.when(prior > 0, cur % prior) * shift
    second_rest = F.when(prior > 0, first_rest % prior) * shift
    order = [F.when(prior == 0, cur).desc_nulls_last(), divide(cur).desc(), divide(first_rest).desc(), divide(second_rest).desc()]
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(*order, "database_id"))
    return _database_sums(storage, p).where(more > 0).select(
        "account_id", rank.cast("int").alias("growth_rank"), "database_id", "database_name",
        *gib_trend_columns(F.col("cur_bytes"), F.col("prior_bytes"), p),
        round_div(more, F.lit(p.d * GIB_BYTES), 3, scale=0).alias("growth"),
    ).select("account_id", "growth_rank", "database_id", "database_name", "mtd", "forecast", "prior_month", "growth", "change_pct")
