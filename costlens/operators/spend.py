"""Billed spend: month-to-date, trailing-average forecast and prior month.

Billing rows are already money.  Identical repeated rows count once.  The
accounts reported are those with any billing row up to ``as_of``; sums over a
window without rows are 0.  Only the rows inside the reporting windows are
de-duplicated, so the older history is scanned for account ids alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import percent_change, round_div, round_half_away, small_int

TOTAL_LABEL = "Total Usage"


def _billed_keys(billing: DataFrame, p: Period, key: str) -> DataFrame:
    return (
        billing.where(F.col("usage_date") <= F.lit(p.as_of_date))
        .where(F.col(key).isNotNull())
        .select(key)
        .distinct()
    )


def spend_window_sums(billing: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                      key: str = "account_id", billed_keys: DataFrame | None = None) -> DataFrame:
    """Per key with billing up to ``as_of``: exact month-to-date, trailing and prior-month sums.

    ``billed_keys`` (the keys with a billing row up to ``as_of``) may be passed
    in when the caller already has them, to avoid another scan of the history.
    """
    p = Period.of(as_of)
    trailing_first = p.trailing_first_date(days)
    first = min(p.prior_start, trailing_first, p.month_start)
    window_rows = billing.where(
        (F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") <= F.lit(p.as_of_date))
    ).where(F.col(key).isNotNull()).dropDuplicates()
    amount = F.col("usage_in_currency")
    zero = F.lit(0).cast("decimal(18,6)")
    d = F.col("usage_date")

    def in_range(lo, hi):
        return F.sum(F.when((d >= F.lit(lo)) & (d <= F.lit(hi)), amount).otherwise(zero))

    sums = window_rows.groupBy(key).agg(
        in_range(p.month_start, p.as_of_date).alias("mtd_exact"),
        in_range(trailing_first, p.as_of_date).alias("trailing"),
        in_range(p.prior_start, p.prior_end).alias("prior"),
    )
    keys = _billed_keys(billing, p, key) if billed_keys is None else billed_keys.select(key)
    joined = keys.join(sums, key, "left")
    return joined.select(
        key,
        *[F.coalesce(F.col(c), F.lit(0).cast("decimal(28,6)")).alias(c) for c in ("mtd_exact", "trailing", "prior")]
    )


def _forecast_numerator(mtd_rounded, trailing, p: Period, days: int):
    """``forecast * days = mtd * days + trailing * (n - d)``."""
    return mtd_rounded * small_int(days) + trailing * small_int(p.n - p.d)


def spend_trend_columns(sums: DataFrame, p: Period, days: int, key: str, label: str | None) -> DataFrame:
    mtd = round_half_away(F.col("mtd_exact"), 2)
    num = _forecast_numerator(mtd, F.col("trailing"), p, days)
    cols = [F.col(key)]
    if label is not None:
        cols.append(F.lit(label).alias("label"))
    cols += [
        mtd.alias("mtd"),
        round_div(num, small_int(days), 2).alias("forecast"),
        round_half_away(F.col("prior"), 2).alias("prior_month"),
        percent_change(num - F.col("prior") * small_int(days), F.col("prior") * small_int(days)).alias("change_pct"),
    ]
    return sums.select(*cols)


def spend_mtd(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spend from the first of the month through ``as_of``, rounded to cents."""
    sums = spend_window_sums(billing, as_of)
    return sums.select("account_id", round_half_away(F.col("mtd_exact"), 2).alias("mtd"))


def spend_forecast(billing: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Month-to-date spend plus the trailing ``days`` daily average times the days left."""
    p = Period.of(as_of)
    sums = spend_window_sums(billing, as_of, days)
    mtd = round_half_away(F.col("mtd_exact"), 2)
    return sums.select(
        "account_id",
        F.col("trailing").cast("decimal(38,6)").alias("trailing"),
        round_div(_forecast_numerator(mtd, F.col("trailing"), p, days), small_int(days), 2).alias("forecast"),
    )


def spend_prior_period(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spend over the previous calendar month, the baseline of the spend change."""
    sums = spend_window_sums(billing, as_of)
    return sums.select("account_id", round_half_away(F.col("prior"), 2).alias("prior_month"))


def spend_trend(billing: DataFrame, as_of=DEFAULT_AS_OF, total_label: str = TOTAL_LABEL,
                days: int = 30, key: str = "account_id", billed_keys: DataFrame | None = None) -> DataFrame:
    """The total row: spend month-to-date, forecast, prior month and change of forecast vs prior."""
    p = Period.of(as_of)
    sums = spend_window_sums(billing, as_of, days, key, billed_keys)
    return spend_trend_columns(sums, p, days, key, total_label)


def organization_spend_trend(billing: DataFrame, as_of=DEFAULT_AS_OF,
                             total_label: str = TOTAL_LABEL, days: int = 30) -> DataFrame:
    """:func:`spend_trend` over a whole organization's billing rows."""
    return spend_trend(billing, as_of, total_label, days, key="organization_name")


def spend_trailing_month(billing: DataFrame, as_of=DEFAULT_AS_OF, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Spend over the calendar month ending at ``as_of``, shown as both mtd and forecast."""
    p = Period.of(as_of)
    first = p.trailing_month_first_date()
    rows = billing.where(
        (F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") <= F.lit(p.as_of_date))
    ).dropDuplicates()
    sums = rows.groupBy("account_id").agg(F.sum("usage_in_currency").alias("spend"))
    keys = _billed_keys(billing, p, "account_id")
    total = round_half_away(F.coalesce(F.col("spend"), F.lit(0)), 2)
    return keys.join(sums, "account_id", "left").select(
        "account_id",
        F.lit(total_label).alias("label"),
        total.alias("mtd"),
        total.alias("forecast"),
        F.lit(None).cast("decimal(38,2)").alias("prior_month"),
        F.lit(None).cast("decimal(38,1)").alias("change_pct"),
    )


def spend_by_usage_type_monthly(billing: DataFrame, as_of=DEFAULT_AS_OF,
                                keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Spend, units and billed days per account, month and usage type (adjustments apart)."""
    p = Period.of(as_of)
    rows = billing.where(F.col("usage_date") <= F.lit(p.as_of_date)).dropDuplicates()
    mk = (F.year("usage_date") * 100 + F.month("usage_date")).cast("int").alias("month_key")
    sums = rows.groupBy(*keys, mk, "usage_type").agg(
        F.sum("usage_in_currency").alias("amount"),
        F.sum("usage").alias("units"),
        F.countDistinct("usage_date").alias("days"),
    )
    return sums.select(
        *keys,
        "month_key",
        "usage_type",
        round_half_away(F.col("amount"), 2).alias("amount"),
        F.col("units").cast("decimal(38,9)").alias("units"),
        F.col("days").cast("int").alias("days"),
    )
