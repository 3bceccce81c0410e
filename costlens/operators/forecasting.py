"""Model-based forecasts and anomaly flags learned from daily credits.

The run-rate forecast assumes every day of the month costs the same.  These
operators learn from each account's own history instead, all as grouped
aggregates and windows over *daily* sums (one row per account and day):

* :func:`learned_month_end_forecast` learns, per account and day of month,
  which share of the month total is usually spent by that day, and divides
  month-to-date by it;
* :func:`weekly_seasonal_forecast` fits a linear trend plus a weekday pattern
  by repeated refinement (backfitting) and projects the remaining days;
* :func:`usage_anomaly_detection` compares each day with the same weekday of
  the previous weeks and flags large deviations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, add_months, ts_lit
from costlens.functions.numbers import month_key, zero_if_null
from costlens.operators.merge import merge_metering, winning_credits
from costlens.sources.storage_paths import shared_root


def daily_series(metering: DataFrame, first: dt.date | None, as_of, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Merged credits per key and day from ``first`` (or the beginning) through ``as_of``, with idle days as 0.

    Idle days are generated per key between its first active day and the
    as_of date (at most the length of the history).
    """
    p = Period.of(as_of)
    rows = metering.where(F.col("start_time") <= ts_lit(p.as_of))
    if first is not None:
        rows = rows.where(F.col("start_time") >= ts_lit(dt.datetime.combine(first, dt.time())))
    merged = winning_credits(rows) if "name" not in keys else merge_metering(rows)
    daily = merged.groupBy(*keys, F.to_date("start_time").alias("day")).agg(
        F.sum(zero_if_null(F.col("credits_used"))).cast("double").alias("credits")
    )
    spans = daily.groupBy(*keys).agg(F.min("day").alias("first_day"))
    spine = spans.select(*keys, F.explode(F.sequence(F.col("first_day"), F.lit(p.as_of_date))).alias("day"))
    return spine.join(daily, [*keys, "day"], "left").select(
        *keys, "day", F.coalesce(F.col("credits"), F.lit(0.0)).alias("credits")
    )


def learned_month_end_forecast(metering: DataFrame, as_of=DEFAULT_AS_OF, training_months: int | None = None) -> DataFrame:
    """Month-end credits per account from the learned within-month spending curve.

    Training: for each complete month before ``as_of``'s month (the last
    ``training_months`` of them, if given), the share of the month total spent by the end of each
    day of month; the curve is its mean per account and day.  A month in which
    the account only started is left out.  Forecast:
    month-to-date divided by the curve at ``as_of``'s day (the run-rate
    forecast when no training month exists or the share is 0).
    """
    p = Period.of(as_of)
    first = None
    if training_months is not None:
        first = add_months(dt.datetime.combine(p.month_start, dt.time()), -training_months).date()
    series = daily_series(metering, first, as_of).withColumn("mk", month_key(F.col("day")))
    month_w = Window.partitionBy("account_id", "mk").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = series.withColumn("mtd", F.sum("credits").over(month_w)).withColumn(
        "total", F.sum("credits").over(Window.partitionBy("account_id", "mk"))
    )
    whole = F.min("day").over(Window.partitionBy("account_id", "mk")) == F.trunc("day", "month")
    training = cumulative.withColumn("whole", whole).where(
        (F.col("mk") < F.lit(p.month_key)) & (F.col("total") > 0) & F.col("whole"))
    # Months shorter than as_of's day count as fully spent by then.
    curve = training.where(F.dayofmonth("day") <= F.lit(p.d)).groupBy("account_id", "mk").agg(
        F.max_by("mtd", "day").alias("mtd_at_d"), F.first("total").alias("total")
    ).groupBy("account_id").agg(
        F.avg(F.col("mtd_at_d") / F.col("total")).alias("learned_share"),
        F.countDistinct("mk").alias("training_months"),
    )
    current = series.where(F.col("mk") == F.lit(p.month_key)).groupBy("account_id").agg(
        F.sum("credits").alias("mtd")
    )
    joined = current.join(curve, "account_id", "left")
    run_rate = F.col("mtd") * F.lit(p.n / p.d)
    learned = F.when(F.col("learned_share") > 0, F.col("mtd") / F.col("learned_share")).otherwise(run_rate)
    return joined.select(
        "account_id",
        F.lit(p.month_key).alias("month_key"),
        F.col("mtd").alias("mtd_credits"),
        run_rate.alias("run_rate_forecast"),
        learned.alias("learned_forecast"),
        "learned_share",
        F.coalesce(F.col("training_months"), F.lit(0)).cast("int").alias("training_months"),
    )


def usage_anomaly_detection(metering: DataFrame, as_of=DEFAULT_AS_OF, keys: Sequence[str] = ("account_id",),
                            weeks: int = 8, threshold: float = 3.0, min_history: int = 4,
                            report_days: int | None = None) -> DataFrame:
    """Flag days whose credits depart from the same weekday of the previous ``weeks`` weeks.

    ``z = (credits - mean) / stddev`` over the prior same-weekday days; a day is
    anomalous when ``|z| >= threshold`` with at least ``min_history`` prior
    days, or when a flat history (stddev 0) is broken.  ``keys`` selects
    account-days or, with ``("account_id", "name")``, resource-days.  Every day
    up to ``as_of`` is reported, or the last ``report_days`` if given.
    """
    p = Period.of(as_of)
    report_first = None if report_days is None else p.as_of_date - dt.timedelta(days=report_days - 1)
    first = None if report_first is None else report_first - dt.timedelta(days=7 * weeks)
    series = daily_series(metering, first, as_of, keys)
    w = Window.partitionBy(*keys, F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    stats = series.select(
        *keys, "day", "credits",
        F.avg("credits").over(w).alias("expected"),
        F.stddev_samp("credits").over(w).alias("stddev"),
        F.count("credits").over(w).alias("history"),
    )
    z = F.when(F.col("stddev") > 0, (F.col("credits") - F.col("expected")) / F.col("stddev"))
    flat_break = (F.col("stddev") == 0) & (F.abs(F.col("credits") - F.col("expected")) > 1e-9)
    anomalous = (F.col("history") >= min_history) & (F.coalesce(F.abs(z) >= threshold, F.lit(False)) | flat_break)
    reported = stats if report_first is None else stats.where(F.col("day") >= F.lit(report_first))
    return reported.select(
        *keys, F.col("day").alias("usage_date"), F.col("credits").alias("credits_used"),
        "expected", "stddev", z.alias("z_score"), F.coalesce(anomalous, F.lit(False)).alias("is_anomaly"),
    )


def weekly_seasonal_forecast(metering: DataFrame, as_of=DEFAULT_AS_OF, weeks: int | None = None,
                             iterations: int = 5) -> DataFrame:
    """Month-end credits per account from a trend plus weekday pattern fitted by backfitting.

    Model: ``credits(t) = a + b*t + w[weekday(t)]`` with the weekday effects
    summing to 0, fitted on all days before ``as_of``'s date, or on the last
    ``weeks`` weeks if given.  Each refinement fits the trend to credits minus the weekday
    effects (closed-form least squares per account) and then the weekday
    effects to the residuals.  Every round is a pair of grouped aggregates;
    the round's result is checkpointed to cut the lineage.  The forecast is
    month-to-date plus the fitted values of the days left after ``as_of``'s
    date, floored at 0.
    """
    p = Period.of(as_of)
    shared_root(metering.sparkSession)
    fit_first = None if weeks is None else p.as_of_date - dt.timedelta(days=7 * weeks)
    # Month-to-date needs the whole month, however short the fit.
    series = daily_series(metering, None if fit_first is None else min(fit_first, p.month_start), as_of)
    origin = F.lit(p.month_start)
    fitted = series if fit_first is None else series.where(F.col("day") >= F.lit(fit_first))
    train = fitted.where(F.col("day") < F.lit(p.as_of_date)).select(
        "account_id", F.datediff("day", origin).cast("double").alias("t"),
        F.dayofweek("day").alias("dow"), "credits",
    ).checkpoint(eager=True)
    effects = train.select("account_id", "dow").distinct().withColumn("w", F.lit(0.0))
    trend = None
    for _ in range(iterations):
        adjusted = train.join(effects, ["account_id", "dow"], "left").withColumn(
            "y", F.col("credits") - F.coalesce(F.col("w"), F.lit(0.0))
        )
        sums = adjusted.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
            F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        )
        denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
        slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
        trend = sums.select("account_id", slope.alias("b"), F.col("sy"), F.col("st"), F.col("n")).select(
            "account_id", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a")
        ).checkpoint(eager=True)
        residual = train.join(trend, "account_id").withColumn(
            "r", F.col("credits") - F.col("a") - F.col("b") * F.col("t")
        )
        raw = residual.groupBy("account_id", "dow").agg(F.avg("r").alias("w"))
        effects = raw.withColumn(
            "w", F.col("w") - F.avg("w").over(Window.partitionBy("account_id"))
        ).checkpoint(eager=True)
    remaining = [p.as_of_date + dt.timedelta(days=i) for i in range(1, p.n - p.d + 1)]
    mtd = series.where(F.col("day") >= F.lit(p.month_start)).groupBy("account_id").agg(F.sum("credits").alias("mtd"))
    if remaining:
        future = trend.select("account_id", F.explode(F.array(*[F.lit(d) for d in remaining])).alias("day"))
        projected = future.select(
            "account_id", F.datediff("day", origin).cast("double").alias("t"), F.dayofweek("day").alias("dow")
        ).join(trend, "account_id").join(effects, ["account_id", "dow"], "left").groupBy("account_id").agg(
            F.sum(F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("w"), F.lit(0.0))))
            .alias("rest")
        )
    else:
        projected = trend.select("account_id", F.lit(0.0).alias("rest"))
    out = mtd.join(trend, "account_id", "left").join(projected, "account_id", "left")
    return out.select(
        "account_id",
        F.lit(p.month_key).alias("month_key"),
        F.col("mtd").alias("mtd_credits"),
        (F.col("mtd") * F.lit(p.n / p.d)).alias("run_rate_forecast"),
        (F.col("mtd") + F.coalesce(F.col("rest"), F.lit(0.0))).alias("seasonal_forecast"),
        F.col("b").alias("trend_per_day"),
        F.lit(iterations).alias("iterations"),
    )
