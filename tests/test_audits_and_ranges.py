"""Billed cost shares, revised reports, forecast ranges and digest delivery against plain recomputation."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from costlens.functions.dates import add_months
from costlens.operators import allocation, audit, compute
from costlens.plans import batch, refresh
from costlens.sources import tables


def test_billed_cost_is_shared_by_credits(spark):
    day, hour = dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 5)

    def used(account, entity, name, credits):
        return (account, "WAREHOUSE", hour, hour, entity, name, Decimal(credits), None, Decimal(credits), hour)

    def billed(account, usage_type, amount):
        return (account, "O", 1, "N", "R", "Standard", day, usage_type, "USD", Decimal(1), Decimal(amount), "capacity")

    metering = spark.createDataFrame([used("A", 1, "X", 3), used("A", 2, None, 1), used("C", 3, "Z", 1)], tables.METERING_HISTORY)
    billing = spark.createDataFrame(
        [billed("A", "compute", 10), billed("A", "compute", 10), billed("A", "serverless", -2), billed("A", "storage", 99),
         billed("B", "compute", 7)], tables.CURRENCY_USAGE_DAILY)
    got = allocation.billed_cost_by_resource(metering, billing).collect()
    assert {(r["account_id"], r["name"], r["cost"], r["unallocated"]) for r in got} == {
        ("A", "X", 6.0, False), ("A", None, 2.0, False), ("B", None, 7.0, True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revision_audit_equals_the_trend_of_each_day(spark, folder):
    metering = tables.read_table(spark, sf_dir(folder), "metering_history")
    days = [dt.date(2023, 3, 1), dt.date(2023, 5, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 4)]
    got = batch.report_revision_audit(spark, sf_dir(folder)).where(F.col("report_date").isin(days)).collect()
    found = {(r["report_date"], r["account_id"]): tuple(r)[2:] for r in got}
    assert len(found) == len(got)
    expected = defaultdict(lambda: [Decimal(0)] * 6)
    for day in days:
        end = dt.datetime.combine(day, dt.time(23, 59, 59, 999999))
        known = metering.where(F.col("inserted_at") <= F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
        for side, rows in enumerate((known, metering)):
            for r in compute.credit_trend(rows, end).collect():
                expected[day, r["account_id"]][side::2] = [r["mtd"], r["forecast"], r["prior_month"]]
    assert found == {key: tuple(row) for key, row in expected.items()}


@pytest.mark.parametrize("as_of", ["2024-03-10 12:00:00", "2024-03-31 07:30:15"])
def test_forecast_range_uses_every_earlier_month(spark, as_of):
    metering = tables.read_table(spark, sf_dir("sf0.001"), "metering_history")
    got = {r["account_id"]: r for r in batch.forecast_error_range(spark, sf_dir("sf0.001"), as_of).collect()}
    now = dt.datetime.fromisoformat(as_of)
    assert {a: r["forecast"] for a, r in got.items()} == {
        r["account_id"]: r["forecast"] for r in compute.credit_trend(metering, as_of).collect()}
    totals = {(r["account_id"], r["month_key"]): r["credits_used"] for r in compute.monthly_credits(metering, as_of).collect()}
    ratios = defaultdict(list)
    for back in range(1, 14):
        then = add_months(now, -back)
        for r in compute.run_rate_forecast(compute.merged_until(metering, then), "start_time", "credits_used", ["account_id"], then).collect():
            if r["forecast"] > 0:
                ratios[r["account_id"]].append(float(totals[r["account_id"], then.year * 100 + then.month] / r["forecast"]))
    for account, row in got.items():
        past = sorted(ratios[account])
        assert row["months"] == len(past)
        if past and row["forecast"]:
            low, high = past[-(-len(past) // 10) - 1], past[-(-9 * len(past) // 10) - 1]
            assert row["low"] == pytest.approx(float(row["forecast"]) * low, rel=1e-3, abs=0.02)
            assert row["high"] == pytest.approx(float(row["forecast"]) * high, rel=1e-3, abs=0.02)


def test_missing_and_failed_digests_show(spark):
    def at(day, hour=8):
        return dt.datetime(2024, 3, day, hour)

    requests = spark.createDataFrame(     # bodies made up for the test
        [("1", "A", at(1), '{"data":[]}'), ("1", "A", at(2), '{"data":[]}'), ("2", "A", at(3), "{"), ("3", None, at(3), None),
         ("4", "gone", at(4), '{"data":[]}'), ("4", "gone", at(6), '{"data":[]}')], tables.REPORT_REQUESTS)
    accounts = spark.createDataFrame(
        [("A", "a", "O", "R", "E", at(1), None, None), ("B", "b", "O", "R", "E", at(2), at(3), None),
         ("late", "c", "O", "R", "E", at(5), None, None)], tables.ACCOUNTS)
    got = {(r["day"].day, r["account_id"]): (r["ok"], r["failed"], r["outcome"], r["last_ok"] and r["last_ok"].day)
           for r in audit.digest_delivery_audit(requests, accounts).collect()}
    assert got == {
        (1, "A"): (1, 0, "ok", 1), (2, "A"): (0, 0, "missing", 1), (3, "A"): (0, 1, "failed", 1), (4, "A"): (0, 0, "missing", 1),
        (2, "B"): (0, 0, "missing", None), (3, "B"): (0, 0, "missing", None), (3, None): (0, 1, "failed", None),
        (4, "gone"): (1, 0, "ok", 4)}
    assert audit.digest_delivery_audit(requests.limit(0), accounts).count() == 0


def test_legacy_account_notification(spark, tmp_path):
    folder = sf_dir("sf0.001")
    report = defaultdict(list)
    for row in batch.account_report_as_written(spark, folder).collect():
        report[row["account_id"]].append(row)
    got = refresh.notify_account_report_as_written(spark, folder, warehouse=str(tmp_path)).collect()
    whole = {a for a, rows in report.items() if all(r["change_pct"] is not None for r in rows)}
    assert whole and {(r["account_id"], r["channel"]) for r in got} == {(a, c) for a in whole for c in ("slack", "teams")}
    for row in got:
        assert len(row["digest"].split("\n")) == 3 + len(report[row["account_id"]])
        fence = "```\n" if row["channel"] == "teams" else "```"
        assert json.loads(row["payload"]) == {"text": fence + row["digest"] + fence[::-1]}
