"""Trend rows as of every day of a range, computed in one pass.

A backfill does not rerun the daily job once per date.  Merged metering is
summed per key and day; a date spine (one row per key and snapshot date) is
unioned with those daily sums and a running sum over each key's month gives
month-to-date as of every date.  Prior-month totals join on the month key,
and the rate in force on each date is carried forward from the newest billing
day with ``last(..., ignorenulls)``.  Every window holds one key's days of one
month, or one account's billing days, never raw usage rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, days_in_month, end_of_day, parse_date, ts_lit
from costlens.functions.numbers import month_key, percent_change, round_div, round_half_away, small_int, zero_if_null
from costlens.operators.compute import priced
from costlens.operators.merge import merge_metering, winning_credits
from costlens.operators.pricing import DEFAULT_RATE, DEFAULT_RATES, rate_for_level


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _prior_month_start(day: dt.date) -> dt.date:
    return (_month_start(day) - dt.timedelta(days=1)).replace(day=1)


def daily_credits(metering: DataFrame, first: dt.date, last: dt.date, keys: Sequence[str]) -> DataFrame:
    """Merged credits and row counts per key and day between two dates (whole days)."""
    window = (F.col("start_time") >= ts_lit(dt.datetime.combine(first, dt.time()))) & (
        F.col("start_time") <= ts_lit(end_of_day(last))
    )
    # Sums per account need only the winning credits, which aggregate without a sort.
    merged = winning_credits(metering.where(window)) if list(keys) == ["account_id"] else merge_metering(
        metering.where(window))
    return merged.groupBy(*keys, F.to_date("start_time").alias("day")).agg(
        F.sum(zero_if_null(F.col("credits_used"))).cast("decimal(28,6)").alias("credits"),
        F.count(F.lit(1)).alias("rows"),
    )


def running_sums(daily: DataFrame, spine: DataFrame, keys: Sequence[str], values: Sequence[str],
                 partition_by_month: bool = True, trailing_days: int | None = None) -> DataFrame:
    """Sums of daily ``values`` up to each spine row ``(keys, snapshot_date)``.

    With ``partition_by_month`` the sums restart each calendar month
    (month-to-date); with ``trailing_days`` they cover the last that many days
    ending at the snapshot date.  Daily rows and spine rows are unioned and
    summed with a window, so each snapshot costs no join against its days.
    """
    marks = daily.select(*keys, F.col("day").alias("d"), *values, F.lit(False).alias("is_spine")).unionByName(
        spine.select(*keys, F.col("snapshot_date").alias("d"),
                     *[F.lit(0).cast(daily.schema[v].dataType).alias(v) for v in values],
                     F.lit(True).alias("is_spine"))
    )
    if trailing_days is not None:
        day_number = F.datediff(F.col("d"), F.lit("1970-01-01").cast("date"))
        w = Window.partitionBy(*keys).orderBy(day_number).rangeBetween(-(trailing_days - 1), 0)
    else:
        parts = [*keys, month_key(F.col("d"))] if partition_by_month else list(keys)
        w = Window.partitionBy(*parts).orderBy("d").rangeBetween(Window.unboundedPreceding, 0)
    running = marks.select(*keys, "d", "is_spine", *[F.sum(v).over(w).alias(v) for v in values])
    return running.where("is_spine").select(*keys, F.col("d").alias("snapshot_date"), *values)


def month_to_date(daily: DataFrame, spine: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Month-to-date credits (``cur``) and rows (``cur_rows``) for each spine row ``(keys, snapshot_date)``."""
    sums = running_sums(daily, spine, keys, ["credits", "rows"])
    return sums.select(*keys, "snapshot_date", F.col("credits").alias("cur"), F.col("rows").alias("cur_rows"))


def snapshot_credits(metering: DataFrame, start, end, keys: Sequence[str]) -> DataFrame:
    """Per key and snapshot date with current or prior rows: month-to-date and prior-month credits."""
    first, last = parse_date(start), parse_date(end)
    daily = daily_credits(metering, _prior_month_start(first), last, keys)
    spine = daily.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("snapshot_date")
    )
    mtd = month_to_date(daily, spine, keys)
    monthly = daily.groupBy(*keys, month_key(F.col("day")).alias("mk")).agg(
        F.sum("credits").alias("prior"), F.sum("rows").alias("prior_rows")
    )
    prior_key = month_key(F.add_months(F.col("snapshot_date"), -1))
    left = mtd.withColumn("mk", prior_key).alias("l")
    right = monthly.alias("r")
    # Null-safe on every key: the NULL resource name is one resource.
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in [*keys, "mk"]]
    with_prior = left.join(right, cond, "left").select(
        *[F.col(f"l.{k}").alias(k) for k in keys], "l.snapshot_date", "l.cur", "l.cur_rows", "r.prior", "r.prior_rows"
    )
    return with_prior.where((F.col("cur_rows") > 0) | F.coalesce(F.col("prior_rows") > 0, F.lit(False))).select(
        *keys, "snapshot_date", "cur", F.coalesce(F.col("prior"), F.lit(0).cast("decimal(28,6)")).alias("prior")
    )


def rates_by_date(billing: DataFrame, dates: DataFrame, rates: Mapping[str, float] = DEFAULT_RATES,
                  default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The rate in force on each ``(account_id, snapshot_date)``: level of the newest billing day up to it."""
    days = billing.groupBy("account_id", "usage_date").agg(F.max("service_level").alias("level"))
    marks = days.select("account_id", F.col("usage_date").alias("d"), F.struct("level").alias("lv"),
                        F.lit(False).alias("is_spine")).unionByName(
        dates.select("account_id", F.col("snapshot_date").alias("d"),
                     F.lit(None).cast("struct<level:string>").alias("lv"), F.lit(True).alias("is_spine"))
    )
    w = Window.partitionBy("account_id").orderBy("d", "is_spine").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.select("account_id", "d", "is_spine", F.last("lv", ignorenulls=True).over(w).alias("lv"))
    return carried.where("is_spine").select(
        "account_id",
        F.col("d").alias("snapshot_date"),
        F.when(F.col("lv").isNotNull(), rate_for_level(F.col("lv.level"), rates, default_rate)).alias("rate"),
    )


def _priced_snapshot_columns(cur: Column, prior: Column, rate: Column, snapshot: Column) -> list[Column]:
    d = F.dayofmonth(snapshot).cast("decimal(4,0)")
    n = F.dayofmonth(F.last_day(snapshot)).cast("decimal(4,0)")
    return [
        rate.alias("rate"),
        round_half_away(priced(cur, rate), 2).alias("mtd"),
        round_div(priced(cur, rate) * n, d, 2).alias("forecast"),
        round_half_away(priced(prior, rate), 2).alias("prior_month"),
        percent_change(cur * n - prior * d, prior * d).alias("change_pct"),
    ]


def daily_snapshots(metering: DataFrame, billing: DataFrame, start="2024-01-01", end="2024-03-31",
                    rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The priced account trend row as of the end of every date in ``[start, end]``."""
    sums = snapshot_credits(metering, start, end, ["account_id"])
    billed = billing.where(F.col("usage_date") <= F.lit(parse_date(end)))
    rated = sums.join(rates_by_date(billed, sums.select("account_id", "snapshot_date"), rates, default_rate),
                      ["account_id", "snapshot_date"], "left")
    return rated.select(
        "snapshot_date", "account_id",
        *_priced_snapshot_columns(F.col("cur"), F.col("prior"), F.col("rate"), F.col("snapshot_date")),
    )


def resource_daily_snapshots(metering: DataFrame, billing: DataFrame, start="2024-03-01", end="2024-03-31",
                             rates: Mapping[str, float] = DEFAULT_RATES,
                             default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Priced resource trend rows (continuing and new) as of the end of every date in the range."""
    sums = snapshot_credits(metering, start, end, ["account_id", "name"])
    billed = billing.where(F.col("usage_date") <= F.lit(parse_date(end)))
    dates = sums.select("account_id", "snapshot_date").distinct()
    rated = sums.join(rates_by_date(billed, dates, rates, default_rate), ["account_id", "snapshot_date"], "left")
    cols = _priced_snapshot_columns(F.col("cur"), F.col("prior"), F.col("rate"), F.col("snapshot_date"))
    out = rated.select("snapshot_date", "account_id", "name", *cols, "prior")
    change = F.when(F.col("prior") != 0, F.col("change_pct")).otherwise(F.lit(None).cast("decimal(38,1)"))
    return out.withColumn("change_pct", change).drop("prior")


def forecast_accuracy_backtest(metering: DataFrame, first_month="2023-03", last_month="2024-02") -> DataFrame:
    """How far each day's run-rate forecast was from the month's actual total, per account and month.

    For day D of month M, the forecast is month-to-date as of the end of D
    times ``n / d``; the error is its difference from M's actual total in
    percent.  Months whose actual total is 0 are left out.
    """
    first = parse_date(f"{first_month}-01")
    last_start = parse_date(f"{last_month}-01")
    last = last_start.replace(day=days_in_month(last_start.year, last_start.month))
    daily = daily_credits(metering, first, last, ["account_id"])
    actual = daily.groupBy("account_id", month_key(F.col("day")).alias("month_key")).agg(
        F.sum("credits").alias("actual"), F.min("day").alias("any_day")
    ).where(F.col("actual") != 0)
    spine = actual.select(
        "account_id",
        F.explode(F.sequence(F.trunc("any_day", "month"), F.last_day("any_day"))).alias("snapshot_date"),
    )
    mtd = month_to_date(daily, spine, ["account_id"]).withColumn("month_key", month_key(F.col("snapshot_date")))
    joined = mtd.join(actual, ["account_id", "month_key"], "inner")
    d = F.dayofmonth("snapshot_date").cast("decimal(4,0)")
    n = F.dayofmonth(F.last_day("snapshot_date")).cast("decimal(4,0)")
    err = ((F.col("cur") * n - F.col("actual") * d).cast("double") * F.lit(100.0)
           / (F.col("actual") * d).cast("double"))
    scored = joined.select("account_id", "month_key", "snapshot_date", F.abs(err).alias("abs_err"), err.alias("err"),
                           (F.col("snapshot_date") == F.last_day("snapshot_date")).alias("is_last"))
    out = scored.groupBy("account_id", "month_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("abs_err").alias("mean_abs_error_pct"),
        F.max("abs_err").alias("max_abs_error_pct"),
        F.avg(F.when(F.col("abs_err") <= 25, 1.0).otherwise(0.0)).alias("within_25_pct"),
        F.max(F.when(F.col("is_last"), F.col("err"))).alias("last_day_error_pct"),
    )
    return out.select("account_id", "month_key", F.col("days").cast("int").alias("days"),
                      "mean_abs_error_pct", "max_abs_error_pct", "within_25_pct", "last_day_error_pct")


def forecast_error_range(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-end credit forecast per account with the range that its own past forecasts support.

    Every earlier month gives one ratio: its actual total over the run-rate
    forecast made at the same point of that month.  ``low`` and ``high`` scale
    today's forecast by the ratios at the tenth and ninetieth percentile rank.
    """
    p, t = Period.of(as_of), F.col("start_time")
    month = F.trunc(t, "month")
    day = F.least(F.lit(p.d), F.dayofmonth(F.last_day(t)))
    seconds = F.lit(p.as_of.second + p.as_of.microsecond / 1e6).cast("decimal(18,6)")
    same_point = month.cast("timestamp_ntz") + F.make_dt_interval(day - 1, F.lit(p.as_of.hour), F.lit(p.as_of.minute), seconds)
    credits = zero_if_null(F.col("credits_used"))
    months = winning_credits(metering.where(t <= ts_lit(p.as_of))).groupBy("account_id", month.alias("month")).agg(
        F.sum(F.when(t <= same_point, credits).otherwise(F.lit(0).cast("decimal(18,6)"))).alias("so_far"),
        F.sum(credits).alias("total"))
    length = F.dayofmonth(F.last_day("month"))
    ratio = (F.col("total").cast("double") * F.least(F.lit(p.d), length)) / (F.col("so_far").cast("double") * length)
    is_current = F.col("month") == F.lit(p.month_start)
    # One ratio per calendar month, so an account's list stays short.
    accounts = months.groupBy("account_id").agg(
        F.sum(F.when(is_current, F.col("so_far")).otherwise(F.lit(0).cast("decimal(28,6)"))).cast("decimal(28,6)").alias("mtd"),
        F.array_sort(F.collect_list(F.when(~is_current & (F.col("so_far") > 0), ratio))).alias("ratios"),
        F.max("month").alias("newest"),
    ).where(F.col("newest") >= F.lit(p.prior_start))
    exact = F.col("mtd").cast("double") * p.n / p.d
    count = F.size("ratios")

    def scaled(tenths: int) -> Column:
        rank = F.floor((count * tenths + 9) / 10).cast("int")
        return F.when(count > 0, exact * F.try_element_at(F.col("ratios"), F.greatest(rank, F.lit(1))))

    return accounts.select(
        "account_id", round_div(F.col("mtd") * small_int(p.n), small_int(p.d), 2).alias("forecast"),
        count.alias("months"), scaled(1).alias("low"), scaled(9).alias("high"))
