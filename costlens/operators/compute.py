"""Compute (metering) usage: monthly sums, run-rate forecasts and priced trends.

All trend operators read the merged metering of two calendar windows only:
the current month from its first day through ``as_of`` and the whole
previous month.  The window bounds are literals, so they reach the Parquet
scan, and one conditional aggregate computes both windows in a single pass.

Forecast: ``mtd * n / d`` where ``d`` is the day of month of ``as_of`` and
``n`` the days in its month: month-to-date plus the average over the elapsed
days (idle days count) times the days left.  Every figure is computed
exactly and rounded once, half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.functions.numbers import (
    CREDIT_TYPE,
    month_key,
    percent_change,
    round_div,
    round_half_away,
    small_int,
    zero_if_null,
)
from costlens.operators.merge import merge_metering, winning_credits
from costlens.operators.pricing import DEFAULT_RATE, DEFAULT_RATES, credit_rate

CREDIT_COLUMNS = ["credits_used_compute", "credits_used_cloud_services", "credits_used"]


def merged_until(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merged metering with ``start_time <= as_of``."""
    p = Period.of(as_of)
    return merge_metering(metering.where(F.col("start_time") <= ts_lit(p.as_of)))


def merged_trend_window(metering: DataFrame, p: Period) -> DataFrame:
    """Merged metering from the first day of the prior month through ``as_of``."""
    window = (F.col("start_time") >= ts_lit(p.prior_start_ts)) & (F.col("start_time") <= ts_lit(p.as_of))
    return merge_metering(metering.where(window))


def account_trend_window(metering: DataFrame, p: Period) -> DataFrame:
    """Winning credits per interval over the trend window; enough for account-level sums."""
    window = (F.col("start_time") >= ts_lit(p.prior_start_ts)) & (F.col("start_time") <= ts_lit(p.as_of))
    return winning_credits(metering.where(window))


def monthly_credits(metering: DataFrame, as_of=DEFAULT_AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Compute, cloud-services and total credits per account[, by...] and ``year*100+month``.

    NULL credits count as 0.  Partial aggregation before the shuffle keeps a
    hot account to one partial row per task and month.
    """
    merged = merged_until(metering, as_of)
    keys = ["account_id", *by]
    out = merged.groupBy(*keys, month_key(F.col("start_time")).alias("month_key")).agg(
        *[F.sum(zero_if_null(F.col(c))).cast(CREDIT_TYPE).alias(c) for c in CREDIT_COLUMNS]
    )
    return out.select(*keys, "month_key", *CREDIT_COLUMNS)


def monthly_credits_by_resource(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """:func:`monthly_credits` per resource name, compared exactly as stored (NULL is one group)."""
    return monthly_credits(metering, as_of, by=("name",))


def period_credits(merged: DataFrame, p: Period, keys: Sequence[str]) -> DataFrame:
    """Current-period and prior-month credit sums per key, in one aggregate.

    Only keys with a row in either window appear; a missing side is 0.
    """
    credits = zero_if_null(F.col("credits_used"))
    is_current = (F.col("start_time") >= ts_lit(p.month_start_ts)) & (F.col("start_time") <= ts_lit(p.as_of))
    is_prior = (F.col("start_time") >= ts_lit(p.prior_start_ts)) & (F.col("start_time") < ts_lit(p.month_start_ts))
    zero = F.lit(0).cast("decimal(18,6)")
    return merged.groupBy(*keys).agg(
        F.sum(F.when(is_current, credits).otherwise(zero)).alias("cur_credits"),
        F.sum(F.when(is_prior, credits).otherwise(zero)).alias("prior_credits"),
    )


def forecast_numerator(cur: Column, p: Period) -> Column:
    """``cur * n``; the forecast is this divided by ``d``."""
    return cur * small_int(p.n)


def change_numerator(cur: Column, prior: Column, p: Period) -> Column:
    """``cur * n - prior * d``; the percent change is this over ``prior * d``."""
    return cur * small_int(p.n) - prior * small_int(p.d)


def trend_columns(cur: Column, prior: Column, p: Period) -> list[Column]:
    """Unpriced mtd, forecast, prior_month (2 places) and change_pct (1 place)."""
    return [
        round_half_away(cur, 2).alias("mtd"),
        round_div(forecast_numerator(cur, p), small_int(p.d), 2).alias("forecast"),
        round_half_away(prior, 2).alias("prior_month"),
        percent_change(change_numerator(cur, prior, p), prior * small_int(p.d)).alias("change_pct"),
    ]


def priced(credits: Column, rate: Column) -> Column:
    """``credits * rate`` exactly (narrow operand types keep all 8 fraction digits)."""
    return credits.cast("decimal(24,6)") * rate.cast("decimal(6,2)")


def priced_trend_columns(cur: Column, prior: Column, rate: Column, p: Period) -> list[Column]:
    """Cost mtd, forecast and prior_month (credits times rate, then rounded) and the credit change.

    The change is computed from credits, so it does not depend on the rate.
    """
    return [
        rate.alias("rate"),
        round_half_away(priced(cur, rate), 2).alias("mtd"),
        round_div(priced(cur, rate) * small_int(p.n), small_int(p.d), 2).alias("forecast"),
        round_half_away(priced(prior, rate), 2).alias("prior_month"),
        percent_change(change_numerator(cur, prior, p), prior * small_int(p.d)).alias("change_pct"),
    ]


def credit_trend(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpriced account trend: mtd, forecast, prior month and change in credits."""
    p = Period.of(as_of)
    sums = period_credits(account_trend_window(metering, p), p, ["account_id"])
    return sums.select("account_id", *trend_columns(F.col("cur_credits"), F.col("prior_credits"), p))


def resource_period_credits(metering: DataFrame, p: Period) -> DataFrame:
    return period_credits(merged_trend_window(metering, p), p, ["account_id", "name"])


def credit_trend_by_resource(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpriced trend per (account, resource name) used this month or last."""
    p = Period.of(as_of)
    sums = resource_period_credits(metering, p)
    return sums.select("account_id", "name", *trend_columns(F.col("cur_credits"), F.col("prior_credits"), p))


def resource_run_rate_forecast(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date credits per resource and the run-rate month-end forecast (6 places)."""
    p = Period.of(as_of)
    window = (F.col("start_time") >= ts_lit(p.month_start_ts)) & (F.col("start_time") <= ts_lit(p.as_of))
    merged = merge_metering(metering.where(window))
    sums = merged.groupBy("account_id", "name").agg(F.sum(zero_if_null(F.col("credits_used"))).alias("mtd"))
    return sums.select(
        "account_id",
        "name",
        F.col("mtd").cast(CREDIT_TYPE).alias("mtd_credits"),
        round_div(forecast_numerator(F.col("mtd"), p), small_int(p.d), 6).cast(CREDIT_TYPE).alias("forecast_credits"),
    )


def run_rate_forecast(df: DataFrame, time_col: str, value_col: str, keys: Sequence[str],
                      as_of=DEFAULT_AS_OF, places: int = 6) -> DataFrame:
    """Month-to-date sum of any series and its run-rate month-end forecast, per key.

    Rows from the first day of ``as_of``'s month through ``as_of`` count
    (``time_col`` may be a date or a timestamp); ``forecast = mtd * n / d``.
    The caller de-duplicates its input first when repeats must count once.
    """
    p = Period.of(as_of)
    t = F.col(time_col)
    window = (t >= F.lit(p.month_start)) & (t <= (ts_lit(p.as_of) if df.schema[time_col].dataType.typeName()
                                                    != "date" else F.lit(p.as_of_date)))
    sums = df.where(window).groupBy(*keys).agg(F.sum(zero_if_null(F.col(value_col))).alias("mtd"))
    return sums.select(
        *keys,
        F.col("mtd").cast(f"decimal(38,{places})").alias("mtd"),
        round_div(F.col("mtd") * small_int(p.n), small_int(p.d), places).alias("forecast"),
    )


def price_credits(credit_rows: DataFrame, rate_table: DataFrame,
                  columns: Sequence[str] = ("mtd", "forecast", "prior_month")) -> DataFrame:
    """Multiply credit columns by each account's rate from ``rate_table`` and round to cents.

    The rate table holds one row per account; the plain left join lets
    adaptive execution broadcast it when it is measured small.  Accounts
    without a rate get NULL costs.
    """
    joined = credit_rows.join(rate_table.select("account_id", "rate"), "account_id", "left")
    priced_cols = {c: round_half_away(priced(F.col(c), F.col("rate")), 2) for c in columns}
    return joined.withColumns(priced_cols)


def _with_rates(sums: DataFrame, billing: DataFrame, as_of, rates, default_rate) -> DataFrame:
    """Attach each account's rate.

    Both sides hold one row per account after aggregation; the plain join lets
    adaptive execution broadcast the rate table when its measured size is
    small and fall back to a shuffle join when it is not.
    """
    rate_table = credit_rate(billing, as_of, rates, default_rate).select("account_id", "rate")
    return sums.join(rate_table, "account_id", "left")


def account_trend(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                  rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Priced month-to-date cost, month-end forecast, prior month cost and change per account.

    Accounts without a billing row up to ``as_of`` have a NULL rate and NULL costs.
    """
    p = Period.of(as_of)
    sums = period_credits(account_trend_window(metering, p), p, ["account_id"])
    joined = _with_rates(sums, billing, as_of, rates, default_rate)
    return joined.select(
        "account_id", *priced_trend_columns(F.col("cur_credits"), F.col("prior_credits"), F.col("rate"), p)
    )


def priced_resource_trend(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                          rates: Mapping[str, float] = DEFAULT_RATES,
                          default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Every resource used this month or last, priced, with its unrounded prior credits."""
    p = Period.of(as_of)
    sums = resource_period_credits(metering, p)
    joined = _with_rates(sums, billing, as_of, rates, default_rate)
    return joined.select(
        "account_id",
        "name",
        *priced_trend_columns(F.col("cur_credits"), F.col("prior_credits"), F.col("rate"), p),
        "prior_credits",
        "cur_credits",
    )


def resource_trend(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                   rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Priced trend of each resource whose prior-month credits are not 0 (idle ones included)."""
    rows = priced_resource_trend(metering, billing, as_of, rates, default_rate)
    return rows.where(F.col("prior_credits") != 0).drop("prior_credits", "cur_credits")


def new_resource_trend(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                       rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Priced rows of resources with no prior-month credits; their change is NULL."""
    rows = priced_resource_trend(metering, billing, as_of, rates, default_rate)
    return rows.where(F.col("prior_credits") == 0).drop("prior_credits", "cur_credits").withColumn(
        "change_pct", F.lit(None).cast("decimal(38,1)")
    )


def all_resource_trend(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                       rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """:func:`resource_trend` and :func:`new_resource_trend` from one aggregate."""
    rows = priced_resource_trend(metering, billing, as_of, rates, default_rate)
    change = F.when(F.col("prior_credits") != 0, F.col("change_pct")).otherwise(F.lit(None).cast("decimal(38,1)"))
    return rows.withColumn("change_pct", change).drop("prior_credits", "cur_credits")
