"""Hand-worked rows for storage growth and budget alerts."""

import datetime as dt
from decimal import Decimal

from conftest import sf_dir
from costlens.operators import budgets
from costlens.operators.storage import storage_growth_outliers
from costlens.plans import batch
from costlens.sources import tables

GIB = 2**30


def test_growth_ranks_new_databases_then_ratios(spark):
    march, february = dt.date(2024, 3, 5), dt.date(2024, 2, 5)
    sizes = {1: (31, 31), 2: (10, 0), 3: (20, 0), 4: (30, 30), 5: (60, 60), 6: (10, 31), 7: (10, 62)}
    rows = [("A", day, n, f"D{n}", None, Decimal(size * GIB), None)
            for n, pair in sizes.items() for day, size in zip((march, february), pair) if size]
    got = storage_growth_outliers(spark.createDataFrame(rows, tables.STORAGE_USAGE_DAILY), "2024-03-10 12:00:00").collect()
    # 31 days in the month and 10 gone: a forecast is 3.1 times the month so far.
    assert [r["database_id"] for r in sorted(got, key=lambda r: r["growth_rank"])] == [3, 2, 1, 4, 5]
    first = next(r for r in got if r["database_id"] == 1)
    assert (first["growth"], first["change_pct"]) == (Decimal("65.100"), Decimal("210.0"))


def test_newest_budget_counts_and_null_withdraws(spark):
    rows = [(1, "O", "A", dt.date(2024, 1, 1), Decimal(5)), (2, "O", "A", dt.date(2024, 3, 1), Decimal(6)),
            (3, "O", "A", dt.date(2024, 3, 1), Decimal(7)), (4, "O", "A", dt.date(2024, 4, 1), Decimal(8)),
            (5, "O", None, dt.date(2024, 1, 1), Decimal(9)), (6, "P", None, dt.date(2024, 1, 1), Decimal(9)),
            (7, "P", None, dt.date(2024, 2, 1), None)]
    got = budgets.budgets_in_force(spark.createDataFrame(rows, tables.BUDGETS), "2024-03-10 12:00:00").collect()
    assert sorted(tuple(r) for r in got) == [("account", "A", 3, Decimal(7)), ("organization", "O", 5, Decimal(9))]


def test_alerts_agree_with_the_account_trend(spark):
    folder = sf_dir("sf0.01")
    forecasts = {r["account_id"]: r["forecast"] for r in batch.account_trend(spark, folder).collect()}
    alerts = batch.budget_threshold_alerts(spark, folder).collect()
    assert alerts and all(r["overrun"] == r["forecast"] - r["monthly_amount"] > 0 for r in alerts)
    assert all(forecasts[r["target"]] == r["forecast"] for r in alerts if r["scope"] == "account")


def test_new_resources_alert_by_cost(spark):
    rows = batch.cost_spike_alerts(spark, sf_dir("sf0.01")).collect()
    new = [r for r in rows if r["prior_month"] == 0]
    assert new and all(r["change_pct"] is None and r["increase"] == r["forecast"] > 0 for r in new)
    assert all(r["forecast"] >= r["prior_month"] * Decimal("1.25") for r in rows)
