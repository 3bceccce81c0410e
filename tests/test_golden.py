"""Hand-worked results on the small fixture, for the documented and the as-written reports."""

from decimal import Decimal

import pytest

from costlens.operators import as_written, compute, digest, reports, spend, storage
from fixtures import AS_OF, tables


def D(x):
    return None if x is None else Decimal(x)


def by_key(df, key="account_id"):
    return {r[key]: r for r in df.collect()}


def figures(row):
    return (row["mtd"], row["forecast"], row["prior_month"], row["change_pct"])


@pytest.fixture(scope="module")
def fx(spark):
    return tables(spark)


def test_account_trend_documented(fx):
    _, metering, _, billing = fx
    row = by_key(compute.account_trend(metering, billing, AS_OF))["A1"]
    assert row["rate"] == D("2.00")
    assert figures(row) == (D("30.00"), D("93.00"), D("100.00"), D("-7.0"))


def test_credit_trend_documented(fx):
    _, metering, _, _ = fx
    row = by_key(compute.credit_trend(metering, AS_OF))["A1"]
    assert figures(row) == (D("15.00"), D("46.50"), D("50.00"), D("-7.0"))


def test_resource_rows_documented(fx):
    _, metering, _, billing = fx
    continuing = by_key(compute.resource_trend(metering, billing, AS_OF), "name")
    new = by_key(compute.new_resource_trend(metering, billing, AS_OF), "name")
    assert set(continuing) == {"WH_A", "WH_MID"}
    assert figures(continuing["WH_A"]) == (D("24.00"), D("74.40"), D("80.00"), D("-7.0"))
    assert figures(continuing["WH_MID"]) == (D("0.00"), D("0.00"), D("20.00"), D("-100.0"))
    assert set(new) == {"WH_NEW"}
    assert figures(new["WH_NEW"]) == (D("6.00"), D("18.60"), D("0.00"), None)


def test_storage_trend_documented(fx):
    _, _, st, _ = fx
    row = by_key(storage.storage_trend(st, AS_OF))["A1"]
    assert row["label"] == "DATABASE_BYTES(GB)"
    assert figures(row) == (D("26.000"), D("80.600"), D("20.000"), D("303.0"))


def test_spend_rows_documented(fx):
    _, _, _, billing = fx
    total = by_key(spend.spend_trend(billing, AS_OF))["A1"]
    assert figures(total) == (D("30.00"), D("114.00"), D("110.00"), D("3.6"))
    trailing = by_key(spend.spend_trailing_month(billing, AS_OF))["A1"]
    assert figures(trailing) == (D("80.00"), D("80.00"), None, None)


def test_as_written_account_and_credit_rows(fx):
    accounts, metering, _, billing = fx
    row = by_key(as_written.account_trend_as_written(accounts, metering, billing, AS_OF))["A1"]
    assert figures(row) == (D("100.00"), D("100.00"), D("30.00"), D("933.3"))
    unpriced = by_key(as_written.credit_trend_as_written(metering, AS_OF))["A1"]
    assert figures(unpriced) == (D("50.00"), D("50.00"), D("15.00"), D("233.3"))


def test_as_written_resource_rows(fx):
    accounts, metering, _, billing = fx
    cont = by_key(as_written.resource_trend_as_written(accounts, metering, billing, AS_OF), "name")
    new = by_key(as_written.new_resource_trend_as_written(accounts, metering, billing, AS_OF), "name")
    assert set(cont) == {"WH_A", "WH_OLD"}
    assert figures(cont["WH_A"]) == (D("24.00"), D("200.00"), D("20.00"), D("3600.0"))
    assert figures(cont["WH_OLD"]) == (D("0.00"), D("0.00"), D("10.00"), D("-400.0"))
    assert figures(new["WH_NEW"]) == (D("6.00"), D("132.00"), D("0.00"), D("132.0"))


def test_as_written_storage_and_total(fx):
    _, _, st, billing = fx
    row = by_key(as_written.storage_trend_as_written(st, AS_OF))["A1"]
    assert figures(row) == (D("26.000"), D("332.000"), D("20.000"), D("1560.0"))
    total = by_key(as_written.spend_trend_as_written(billing, AS_OF), "organization_name")["ORG"]
    assert figures(total) == (D("30.00"), D("114.00"), D("90.00"), D("-66.7"))


def test_resource_digest_documented(fx):
    _, metering, st, billing = fx
    report = reports.resource_report(metering, st, billing, AS_OF)
    lines = digest.digest_lines(reports.report_feed(report))
    accounts = reports.active_accounts(metering, st, billing, AS_OF)
    text = by_key(digest.digest(lines, accounts))["A1"]["text"]
    assert text == "\n".join([
        "Account             | Forecast*    | Change",
        "-------------------------------------------",
        "Total Usage         | $114.00      | 3.6%",
        "WH_A                | $74.40       | -7.0%",
        "WH_NEW              | $18.60       | n/a",
        "WH_MID              | $0.00        | -100.0%",
        "DATABASE_BYTES(GB)  | 80.600       | 303.0%",
        "* Forecast components may be ±15-25%",
    ])


def test_account_report_has_two_rows_per_account(fx):
    _, metering, st, billing = fx
    rows = reports.account_report(metering, st, billing, AS_OF).collect()
    assert sorted((r["section"], r["label"]) for r in rows) == [("compute", "A1"), ("storage", "DATABASE_BYTES(GB)")]


def test_as_written_masks(spark):
    from costlens.functions.text import mask_number

    df = spark.createDataFrame([(Decimal("200"), Decimal("3600.0"), Decimal("332.000"), Decimal("-7.0"),
                                 Decimal("1234567"))],
                               "money decimal(38,3), pct decimal(38,1), gib decimal(38,3), neg decimal(38,1), "
                               "big decimal(38,3)")
    row = df.select(
        mask_number(df.money, 6, 2).alias("m"), mask_number(df.pct, 6, 1, "%").alias("p"),
        mask_number(df.gib, 9, 3).alias("g"), mask_number(df.neg, 6, 1, "%").alias("n"),
        mask_number(df.big, 6, 2).alias("b"),
    ).first()
    assert row["m"] == "     200.00"
    assert row["p"] == "   3,600.0%"
    assert row["g"] == "         332.000"
    assert row["n"] == "      -7.0%"
    assert row["b"] == "#" * 11


def test_generic_run_rate_and_pricing(spark, fx):
    from costlens.operators.pricing import credit_rate

    _, metering, st, billing = fx
    credits = by_key(compute.run_rate_forecast(metering, "start_time", "credits_used", ["account_id"], AS_OF))["A1"]
    assert (credits["mtd"], credits["forecast"]) == (D("15.000000"), D("46.500000"))
    gib = by_key(compute.run_rate_forecast(st, "usage_date", "average_database_bytes", ["account_id"], AS_OF, 0))
    assert gib["A1"]["forecast"] == D(26 * 1073741824 * 31 // 10)  # 31/10 of 26 GiB-days, .4 rounds down
    priced = compute.price_credits(compute.credit_trend(metering, AS_OF), credit_rate(billing, AS_OF)).first()
    assert (priced["mtd"], priced["forecast"], priced["prior_month"]) == (D("30.00"), D("93.00"), D("100.00"))


def test_cost_spike_alerts_threshold(fx):
    from costlens.operators.usage import cost_spike_alerts

    _, metering, _, billing = fx
    rows = {(r["level"], r["label"]): r for r in cost_spike_alerts(metering, billing, AS_OF, -8.0).collect()}
    assert set(rows) == {("account", "A1"), ("resource", "WH_A"), ("resource", "WH_NEW")}
    assert rows[("account", "A1")]["increase"] == D("-7.00")
    assert [r["label"] for r in cost_spike_alerts(metering, billing, AS_OF).collect()] == ["WH_NEW"]   # no cost last month


def test_draft_reports_in_legacy_text(fx):
    from costlens.operators.as_written import draft_usage_reports_as_written

    got = {(r["report"], r["label"]): tuple(r)[4:] for r in draft_usage_reports_as_written(*fx, AS_OF).collect()}
    storage = ("          26.000", "         332.000", "          20.000", "   1,560.0%")
    assert got == {
        ("account", "A1"): ("      50.00", "      50.00", "      15.00", "    233.3%"),
        ("account", "DATABASE_BYTES(GB)"): storage,
        ("resource", "Total Usage"): ("      80.00", "      80.00", None, None),
        ("resource", "WH_A"): ("      12.00", "     100.00", "      10.00", "    900.0%"),
        ("resource", "WH_OLD"): ("       0.00", "       0.00", "       5.00", "   -100.0%"),
        ("resource", "WH_NEW"): ("       3.00", "      66.00", "       0.00", "     66.0%"),
        ("resource", "DATABASE_BYTES(GB)"): storage,
    }


def test_legacy_message_fails_with_a_missing_change(spark, fx):
    import json

    from costlens.operators.as_written import notify_resource_report_as_written

    accounts, metering, storage, billing = fx
    sent = {r["channel"]: json.loads(r["payload"])["text"] for r in notify_resource_report_as_written(*fx, AS_OF).collect()}
    assert set(sent) == {"slack", "teams"} and "WH_NEW" in sent["slack"] and "None" not in sent["slack"]
    # Without billing before February the total row has no baseline, so its change is missing.
    later = billing.where("usage_date >= '2024-02-25'")
    assert notify_resource_report_as_written(accounts, metering, storage, later, AS_OF).count() == 0
