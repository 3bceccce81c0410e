"""Model-based forecasts on synthetic daily series with known answers."""

import datetime as dt
from decimal import Decimal

from costlens.operators import forecasting
from costlens.sources.tables import METERING_HISTORY

# Synthetic metering rows made up for the test: one row per account and day.


def _metering(spark, credit_of_day, first, last, account="A1"):
    rows = []
    day = first
    while day <= last:
        start = dt.datetime.combine(day, dt.time(8))
        rows.append((account, "WAREHOUSE", start, start + dt.timedelta(hours=1), 1, "WH",
                     Decimal(str(credit_of_day(day))), Decimal(0), Decimal(str(credit_of_day(day))),
                     start + dt.timedelta(hours=2)))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, METERING_HISTORY)


def test_weekly_seasonal_recovers_exact_pattern(spark):
    weekday = [5, 1, 1, 1, 1, 1, 5]
    origin = dt.date(2024, 1, 1)

    def credits(day):
        return 10 + 0.5 * (day - origin).days + weekday[day.weekday()]

    df = _metering(spark, credits, origin, dt.date(2024, 3, 10))
    out = forecasting.weekly_seasonal_forecast(df, "2024-03-10 12:00:00", iterations=10).first()
    mtd = sum(credits(dt.date(2024, 3, d)) for d in range(1, 11))
    rest = sum(credits(dt.date(2024, 3, d)) for d in range(11, 32))
    assert abs(out["seasonal_forecast"] - (mtd + rest)) < 1e-6 * (mtd + rest)
    assert abs(out["trend_per_day"] - 0.5) < 1e-9


def test_anomaly_flags_only_the_spike(spark):
    spike = dt.date(2024, 3, 6)
    df = _metering(spark, lambda d: 100 if d == spike else 10, dt.date(2023, 12, 1), dt.date(2024, 3, 10))
    rows = forecasting.usage_anomaly_detection(df, "2024-03-10 12:00:00").where("is_anomaly").collect()
    assert [r["usage_date"] for r in rows] == [spike]


def test_learned_curve_beats_run_rate_on_front_loaded_months(spark):
    def credits(day):
        return 20 if day.day <= 10 else 0

    df = _metering(spark, credits, dt.date(2023, 3, 1), dt.date(2024, 3, 10))
    out = forecasting.learned_month_end_forecast(df, "2024-03-10 23:00:00").first()
    actual = 200
    assert abs(out["learned_forecast"] - actual) < 1e-6
    assert abs(out["run_rate_forecast"] - actual) > 100


def test_anomaly_of_a_year_ago_is_reported(spark):
    spike = dt.date(2023, 3, 8)
    df = _metering(spark, lambda d: 100 if d == spike else 10, dt.date(2023, 1, 1), dt.date(2024, 3, 10))
    rows = forecasting.usage_anomaly_detection(df, "2024-03-10 12:00:00")
    assert rows.count() == 435
    assert [r["usage_date"] for r in rows.where("is_anomaly").collect()] == [spike]


def test_old_months_count_and_partial_first_month_does_not(spark):
    df = _metering(spark, lambda d: 20 if d.day <= 10 else 0, dt.date(2022, 1, 15), dt.date(2024, 3, 10))
    assert forecasting.learned_month_end_forecast(df, "2024-03-10 23:00:00").first()["training_months"] == 25


def test_short_fit_keeps_the_whole_month_to_date(spark):
    df = _metering(spark, lambda d: 10, dt.date(2024, 1, 1), dt.date(2024, 3, 30))
    out = forecasting.weekly_seasonal_forecast(df, "2024-03-30 12:00:00", weeks=2).first()
    assert out["mtd_credits"] == 300 and abs(out["seasonal_forecast"] - 310) < 1e-6
