"""Level shifts against a brute-force search, gaps worked by hand, and statements that add up to what was billed."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from costlens.operators.day_series import missing_usage_days, usage_level_shifts
from costlens.operators.statements import chargeback_statement, cost_explorer_cube
from costlens.sources.tables import CURRENCY_USAGE_DAILY, METERING_HISTORY, STORAGE_USAGE_DAILY

AS_OF = "2024-03-10 12:00:00"
LAST = dt.date(2024, 3, 9)


def metering(spark, series, factor=1):
    """One row per used day; ``series`` maps a resource number to its daily credits up to ``LAST``."""
    rows = []
    for entity, values in series.items():
        for back, credits in enumerate(reversed(values)):
            if credits is not None:
                start = dt.datetime.combine(LAST - dt.timedelta(days=back), dt.time(5))
                amount = Decimal(str(credits)) * factor
                rows.append(("A", "WAREHOUSE", start, start + dt.timedelta(hours=1), entity, "W", amount, Decimal(0), amount,
                             start + dt.timedelta(hours=2)))
    return spark.createDataFrame(rows, METERING_HISTORY)


def best_split(values, min_days):
    """Position, both means and gain of the best split, by trying each one."""
    values = [Decimal(str(v or 0)) for v in values]
    best = None
    for n1 in range(min_days, len(values) - min_days + 1):
        n2 = len(values) - n1
        m1, m2 = sum(values[:n1]) / n1, sum(values[n1:]) / n2
        gain = (m1 - m2) ** 2 * n1 * n2 / len(values)
        if gain > Decimal("1e-18") and (best is None or gain > best[3] * (1 + Decimal("1e-15"))):
            best = (n1, m1, m2, gain)
    return best


def test_level_shifts_equal_a_search_of_all_splits(spark):
    pick = random.Random(5)
    series = {n: [1] + [pick.choice([None, None, 0, 1, 2.5, 7]) for _ in range(pick.randrange(3, 45))] for n in range(40)}
    series[100] = [3] * 30                                    # never changes
    series[101] = [1] * 10 + [5] * 10
    series[102] = [2] + [None] * 29                           # used once, long ago
    series[103] = [1] * 9 + [4, 4] + [1] * 9                  # two equally good splits
    found = {r["entity_id"]: r for r in usage_level_shifts(metering(spark, series), AS_OF, min_days=4).collect()}
    for entity, values in series.items():
        expected = best_split(values, 4)
        if expected is None:
            assert entity not in found
            continue
        row = found[entity]
        first = LAST - dt.timedelta(days=len(values) - 1)
        assert (row["shift_date"] - first).days == expected[0], entity
        assert row["level_before"] == pytest.approx(float(expected[1])) and row["level_after"] == pytest.approx(float(expected[2]))
        assert 0 < row["explained"] <= 1 + 1e-9
    assert found[101]["explained"] == pytest.approx(1)
    assert 100 not in found


def test_level_shifts_do_not_depend_on_the_unit(spark):
    series = {n: [random.Random(n * 100 + d).randrange(5) + 1 for d in range(25)] for n in range(8)}
    once = usage_level_shifts(metering(spark, series), AS_OF).collect()
    more = usage_level_shifts(metering(spark, series, 1000), AS_OF).collect()
    key = lambda rows: sorted((r["entity_id"], r["shift_date"], round(r["explained"], 9)) for r in rows)
    assert key(once) == key(more) and len(once) == 8


def storage_row(day, database=1, gib=1, deleted=None):
    return ("A", dt.date.fromisoformat(day), database, "DB", deleted and dt.datetime.fromisoformat(deleted), Decimal(gib), None)


def billing_row(day, usage_type, amount, account="A"):
    return (account, "ORG", 1, "main", "EU", "Standard", dt.date.fromisoformat(day), usage_type, "USD", Decimal(1), Decimal(amount),
            "capacity")


def test_missing_days_end_with_the_database_or_stay_open(spark):
    storage = spark.createDataFrame(
        [storage_row(d) for d in ("2024-02-27", "2024-02-27", "2024-03-02", "2024-03-10")]
        + [storage_row("2024-03-01", 2), storage_row("2024-03-03", 2, 0, "2024-03-03 10:00:00")]
        + [storage_row("2024-03-20", 3)], STORAGE_USAGE_DAILY)
    billing = spark.createDataFrame([billing_row("2024-03-08", "compute", 1), billing_row("2024-03-08", "storage", 1)],
                                    CURRENCY_USAGE_DAILY)
    rows = [tuple(r) for r in missing_usage_days(storage, billing, AS_OF).collect()]
    day = dt.date
    assert sorted(rows, key=str) == sorted([
        ("storage", "A", 1, day(2024, 2, 28), day(2024, 3, 1), 3, False),
        ("storage", "A", 1, day(2024, 3, 3), day(2024, 3, 9), 7, False),
        ("storage", "A", 2, day(2024, 3, 2), day(2024, 3, 2), 1, False),
        ("billing", "A", None, day(2024, 3, 9), day(2024, 3, 10), 2, True)], key=str)


def test_statement_adds_up_and_shares_storage_by_bytes(spark):
    billing = spark.createDataFrame(
        [billing_row("2024-03-01", "compute", 10), billing_row("2024-03-01", "storage", 8), billing_row("2024-03-02", None, 3),
         billing_row("2024-03-02", "adjustment", -2), billing_row("2024-02-02", "storage", 5), billing_row("2024-03-11", "storage", 99)],
        CURRENCY_USAGE_DAILY)
    storage = spark.createDataFrame([storage_row("2024-03-01", 1, 3), storage_row("2024-03-01", 2, 1)], STORAGE_USAGE_DAILY)
    rows = {tuple(r) for r in chargeback_statement(metering(spark, {1: [4]}), storage, billing, AS_OF).collect()}
    assert rows == {
        ("A", 202403, "resource", "W", 10.0, False), ("A", 202403, "database", "1", 6.0, False),
        ("A", 202403, "database", "2", 2.0, False), ("A", 202403, "account", None, 3.0, False),
        ("A", 202403, "account", "adjustment", -2.0, False), ("A", 202402, "database", None, 5.0, True)}


def test_cube_keeps_stored_nulls_apart_from_subtotals(spark):
    billing = spark.createDataFrame(
        [billing_row("2023-12-31", "compute", 4), billing_row("2024-01-01", "compute", 1), billing_row("2024-01-01", None, 2),
         billing_row("2024-01-01", "compute", 5, "B"), billing_row("2024-03-01", "compute", 7)], CURRENCY_USAGE_DAILY)
    rows = cost_explorer_cube(billing, AS_OF).collect()
    total = {r["month_key"]: (r["cost"], r["prior_cost"], r["accounts"]) for r in rows
             if all(r[c] is None for c in ("organization_name", "account_id", "region", "usage_type")) and r["cost"] != 2}
    assert total == {202312: (4, None, 1), 202401: (8, 4, 2), 202403: (7, None, 1)}
    # January's cost without a usage type has a row of its own in each of the eight groupings that keep the usage type.
    assert sum(r["month_key"] == 202401 and r["cost"] == 2 for r in rows) == 8
