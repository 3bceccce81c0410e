"""Properties of the documented trends, and calendar and pricing edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlens.functions.dates import Period, add_months
from costlens.operators import compute, pricing
from costlens.sources.tables import CURRENCY_USAGE_DAILY, METERING_HISTORY
from fixtures import AS_OF, metering_rows, tables


def rows_of(df, key="account_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_change_does_not_depend_on_rate(spark):
    _, metering, _, billing = tables(spark)
    priced = rows_of(compute.account_trend(metering, billing, AS_OF))
    unpriced = rows_of(compute.credit_trend(metering, AS_OF))
    assert priced["A1"]["change_pct"] == unpriced["A1"]["change_pct"]


def test_resources_sum_to_the_account(spark):
    _, metering, _, _ = tables(spark)
    p = Period.of(AS_OF)
    by_resource = compute.period_credits(compute.merged_trend_window(metering, p), p, ["account_id", "name"])
    by_account = compute.period_credits(compute.merged_trend_window(metering, p), p, ["account_id"])
    totals = by_resource.groupBy("account_id").agg(F.sum("cur_credits").alias("c"), F.sum("prior_credits").alias("p"))
    a = by_account.first()
    t = totals.first()
    assert (a["cur_credits"], a["prior_credits"]) == (t["c"], t["p"])


def test_forecast_equals_mtd_on_the_last_day(spark):
    _, metering, _, _ = tables(spark)
    row = compute.credit_trend(metering, "2024-03-31 23:59:59.999999").first()
    assert row["forecast"] == row["mtd"]


def test_later_rows_and_other_accounts_have_no_effect(spark):
    _, metering, _, billing = tables(spark)
    later = metering_rows(rows=[("WH_A", "2024-03-10 12:00:01", 100, 0, 100), ("WH_A", "2024-04-02 08:00:00", 7, 0, 7)])
    other = metering_rows(account="B2")
    noisy = metering.unionByName(spark.createDataFrame(later + other, METERING_HISTORY))
    base = rows_of(compute.account_trend(metering, billing, AS_OF))["A1"]
    assert rows_of(compute.account_trend(noisy, billing, AS_OF))["A1"] == base


@pytest.mark.parametrize("as_of, month_start, prior_start, prior_end, d, n", [
    ("2024-01-15 00:00:00", "2024-01-01", "2023-12-01", "2023-12-31", 15, 31),
    ("2024-03-01 00:00:00", "2024-03-01", "2024-02-01", "2024-02-29", 1, 31),
    ("2023-03-02 12:00:00", "2023-03-01", "2023-02-01", "2023-02-28", 2, 31),
    ("2024-02-29 23:59:59", "2024-02-01", "2024-01-01", "2024-01-31", 29, 29),
    ("2024-03-31 12:00:00", "2024-03-01", "2024-02-01", "2024-02-29", 31, 31),
])
def test_calendar_bounds(as_of, month_start, prior_start, prior_end, d, n):
    p = Period.of(as_of)
    assert (str(p.month_start), str(p.prior_start), str(p.prior_end), p.d, p.n) == (
        month_start, prior_start, prior_end, d, n)


def test_month_shift_clamps_to_month_end():
    assert add_months(dt.datetime(2024, 3, 31, 12), -1) == dt.datetime(2024, 2, 29, 12)
    assert add_months(dt.datetime(2024, 3, 10, 12), -2) == dt.datetime(2024, 1, 10, 12)


def test_trailing_window_starts_after_the_shifted_instant():
    p = Period.of("2024-03-10 12:00:00")
    assert p.trailing_first_date(30) == dt.date(2024, 2, 10)
    assert Period.of("2024-03-10 00:00:00").trailing_first_date(30) == dt.date(2024, 2, 10)
    assert p.trailing_month_first_date() == dt.date(2024, 2, 11)


def _billing(spark, rows):
    return spark.createDataFrame(
        [(a, "ORG", 1, "main", "R", level, dt.date.fromisoformat(d), "compute", "USD", Decimal(1), Decimal(1), "capacity")
         for a, d, level in rows], CURRENCY_USAGE_DAILY)


def test_level_edge_cases(spark):
    billing = _billing(spark, [
        ("lower", "2024-03-09", "standard"),
        ("padded", "2024-03-09", "Standard "),
        ("two", "2024-03-09", "Standard"), ("two", "2024-03-09", "Enterprise"),
        ("null_newest", "2024-03-01", "Standard"), ("null_newest", "2024-03-09", None),
        ("future", "2024-03-11", "Standard"),
    ])
    got = rows_of(pricing.credit_rate(billing, AS_OF))
    assert got["lower"]["rate"] == Decimal("3.70")
    assert got["padded"]["rate"] == Decimal("3.70")
    assert got["two"]["service_level"] == "Standard" and got["two"]["rate"] == Decimal("2.00")
    assert got["null_newest"]["service_level"] is None and got["null_newest"]["rate"] == Decimal("3.70")
    assert "future" not in got


def test_half_cent_and_large_costs_round_away_from_zero(spark):
    rows = metering_rows(rows=[("WH_A", "2024-03-01 08:00:00", 0, 0, Decimal("0.0025")),
                               ("WH_B", "2024-03-01 08:00:00", 0, 0, Decimal("500000.125"))])
    metering = spark.createDataFrame(rows, METERING_HISTORY)
    billing = _billing(spark, [("A1", "2024-03-01", "Standard")])
    got = rows_of(compute.resource_trend(metering, billing, AS_OF).unionByName(
        compute.new_resource_trend(metering, billing, AS_OF)), "name")
    assert got["WH_A"]["mtd"] == Decimal("0.01")
    assert got["WH_B"]["mtd"] == Decimal("1000000.25")
