"""Legacy-compatible report arithmetic, for side-by-side reconciliation.

The documented reports (:mod:`costlens.operators.compute` and friends) follow
the stated intent: this month against last month, a per-day run rate, a
change of forecast against prior.  The legacy reports that teams migrate from
followed other rules, and reconciling needs their exact numbers:

* month groups filter on the month *number* only, so the same month of an
  earlier year counts as "current", and later month numbers are dropped;
* the account view keeps the two *oldest* month keys plus a sentinel key
  ``10990101`` (credits 0.01, forecast 0.1) that sorts after every real month;
* forecasts extend the per-*row* average from the group's last row to the
  month end;
* the priced change is ``(F*r - P*r) / P * r * 100``, i.e. scaled by ``r``;
* price and billed totals are organization-wide.

Forecasts are kept as exact fractions ``fnum / fden`` and divided once, at
rounding time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, add_months, ts_lit
from costlens.functions.numbers import GIB_BYTES, month_key, round_div, round_half_away, zero_if_null
from costlens.functions.text import ljust, mask_number, strip_space
from costlens.operators.merge import merge_metering, winning_credits
from costlens.operators.digest import DIVIDER, FOOTER, FORECAST_WIDTH, HEADER, LABEL_WIDTH, webhook_payloads
from costlens.operators.pricing import organization_credit_rate
from costlens.operators.spend import TOTAL_LABEL
from costlens.operators.storage import STORAGE_LABEL

SENTINEL_KEY = 10990101
SENTINEL_CREDITS = "0.01"
SENTINEL_FORECAST = "0.1"
NUM = "decimal(38,6)"


def _days_to_month_end(p: Period, last_start: Column) -> Column:
    return F.datediff(F.lit(p.month_end), F.to_date(last_start))


def month_groups(metering: DataFrame, as_of, by: tuple[str, ...] = ()) -> DataFrame:
    """Month-key groups under the legacy rules, with the forecast as a fraction.

    Keys whose month number equals ``as_of``'s (any year) are "open":
    ``forecast = credits + credits / rows * days_left = credits * (rows + days_left) / rows``
    with ``rows`` the non-NULL credit rows and ``days_left`` counted from the
    group's last start date to ``as_of``'s month end.  Other kept keys are
    closed: ``forecast = credits``.
    """
    p = Period.of(as_of)
    rows = metering.where((F.col("start_time") <= ts_lit(p.as_of)) & (F.month("start_time") <= F.lit(p.as_of_date.month)))
    # Account groups need only the winning credits; resource groups also need the winning name.
    merged = merge_metering(rows) if by else winning_credits(rows)
    groups = merged.groupBy("account_id", *by, month_key(F.col("start_time")).alias("key")).agg(
        F.sum(zero_if_null(F.col("credits_used"))).cast(NUM).alias("credits"),
        F.count("credits_used").alias("rows"),
        F.max("start_time").alias("last_start"),
    )
    is_open = (F.col("key") % 100) == F.lit(p.as_of_date.month)
    days_left = _days_to_month_end(p, F.col("last_start")).cast("decimal(10,0)")
    rows = F.col("rows").cast("decimal(20,0)")
    fnum = F.when(is_open, F.col("credits") * (rows + days_left)).otherwise(F.col("credits"))
    fden = F.when(is_open, F.when(rows > 0, rows)).otherwise(F.lit(1).cast("decimal(20,0)"))
    return groups.select("account_id", *by, "key", "credits", fnum.cast(NUM).alias("fnum"),
                         fden.cast("decimal(20,0)").alias("fden"))


def _r(col: str = "rate") -> Column:
    return F.col(col).cast("decimal(6,2)")


def priced_as_written(cur_credits: Column, fnum: Column, fden: Column, prior: Column, rate: Column) -> list[Column]:
    """mtd, forecast, prior_month at 2 places and the rate-scaled change at 1 place."""
    r = rate.cast("decimal(6,2)")
    return [
        round_half_away(cur_credits.cast("decimal(24,6)") * r, 2).alias("mtd"),
        round_div(fnum.cast("decimal(24,6)") * r, fden, 2).alias("forecast"),
        round_half_away(prior.cast("decimal(24,6)") * r, 2).alias("prior_month"),
        round_div((fnum - prior * fden).cast("decimal(24,6)") * r * r * F.lit(100).cast("decimal(3,0)"),
                  prior * fden, 1).alias("change_pct"),
    ]


def account_rates(accounts: DataFrame, billing: DataFrame, as_of) -> DataFrame:
    """Each account's organization-wide rate (0 for an organization without billing)."""
    orgs = organization_credit_rate(accounts, billing, as_of).select("organization_name", "rate")
    return accounts.select("account_id", "organization_name").join(orgs, "organization_name", "left").select(
        "account_id", F.coalesce(F.col("rate"), F.lit(0).cast("decimal(10,2)")).alias("rate")
    )


def _two_oldest_with_sentinel(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: current (larger) and prior (smaller) of the two smallest keys, sentinel included."""
    sentinel = accounts.select(
        "account_id",
        F.lit(SENTINEL_KEY).alias("key"),
        F.lit(SENTINEL_CREDITS).cast(NUM).alias("credits"),
        F.lit(SENTINEL_FORECAST).cast(NUM).alias("fnum"),
        F.lit(1).cast("decimal(20,0)").alias("fden"),
    )
    both = groups.unionByName(sentinel)
    w = Window.partitionBy("account_id").orderBy("key")
    kept = both.withColumn("k", F.row_number().over(w)).where(F.col("k") <= 2)
    picked = kept.groupBy("account_id").agg(
        F.max(F.struct("key", "credits", "fnum", "fden")).alias("cur"),
        F.min(F.struct("key", "credits", "fnum", "fden")).alias("pri"),
    )
    return picked


def account_trend_as_written(accounts: DataFrame, metering: DataFrame, billing: DataFrame | None,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy account row for every account; ``billing=None`` prices every credit at 1."""
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    groups = month_groups(metering, as_of).join(ids, "account_id", "left_semi")
    picked = _two_oldest_with_sentinel(groups, ids)
    if billing is None:
        rated = picked.withColumn("rate", F.lit(1).cast("decimal(10,2)"))
    else:
        rated = picked.join(account_rates(accounts, billing, as_of), "account_id", "left")
    return rated.select(
        "account_id",
        *priced_as_written(F.col("cur.credits"), F.col("cur.fnum"), F.col("cur.fden"), F.col("pri.credits"),
                           F.col("rate")),
    )


def credit_trend_as_written(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The unpriced legacy account row, for every account with metering up to ``as_of``."""
    p = Period.of(as_of)
    ids = metering.where(F.col("start_time") <= ts_lit(p.as_of)).select("account_id").distinct()
    return account_trend_as_written(ids, metering, None, as_of)


def resource_rows_as_written(accounts: DataFrame, metering: DataFrame, billing: DataFrame | None, as_of) -> DataFrame:
    """Per (account, name): newest-key and oldest-key groups of the account, priced at the org rate, or at 1 without ``billing``."""
    groups = month_groups(metering, as_of, by=("name",))
    bounds = groups.groupBy("account_id").agg(F.max("key").alias("newest"), F.min("key").alias("oldest"))
    g = groups.join(bounds, "account_id", "inner").where(
        (F.col("key") == F.col("newest")) | (F.col("key") == F.col("oldest"))
    )
    zero = F.lit(0).cast(NUM)
    at_newest = F.col("key") == F.col("newest")
    at_oldest = F.col("key") == F.col("oldest")
    per_name = g.groupBy("account_id", "name").agg(
        F.sum(F.when(at_newest, F.col("credits")).otherwise(zero)).alias("cur"),
        F.max(F.when(at_newest, F.struct("fnum", "fden"))).alias("fc"),
        F.sum(F.when(at_oldest, F.col("credits")).otherwise(zero)).alias("prior"),
    )
    # No group at the newest key: forecast 0.  A newest group whose credits are
    # all NULL keeps its NULL divisor, as the account row does.
    fnum = F.when(F.col("fc").isNull(), zero).otherwise(F.col("fc.fnum"))
    fden = F.when(F.col("fc").isNull(), F.lit(1).cast("decimal(20,0)")).otherwise(F.col("fc.fden"))
    if billing is None:
        rated = per_name.withColumn("rate", F.lit(1).cast("decimal(10,2)"))
    else:
        rated = per_name.join(account_rates(accounts, billing, as_of), "account_id", "left")
    return rated.select(
        "account_id", "name", "prior",
        *priced_as_written(F.col("cur"), fnum, fden, F.col("prior"), F.col("rate")),
        round_div(fnum.cast("decimal(24,6)") * _r(), fden, 1).alias("forecast_as_change"),
    )


def resource_trend_as_written(accounts, metering, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resources whose oldest-key credits are not 0: newest month against oldest."""
    rows = resource_rows_as_written(accounts, metering, billing, as_of)
    return rows.where(F.col("prior") != 0).select("account_id", "name", "mtd", "forecast", "prior_month", "change_pct")


def new_resource_trend_as_written(accounts, metering, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resources without oldest-key credits; the forecast cost stands in for the change."""
    rows = resource_rows_as_written(accounts, metering, billing, as_of)
    return rows.where(F.col("prior") == 0).select(
        "account_id", "name", "mtd", "forecast", "prior_month", F.col("forecast_as_change").alias("change_pct")
    )


def all_resource_trend_as_written(accounts, metering, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Continuing and new resource rows from one computation (new rows show the forecast as change)."""
    rows = resource_rows_as_written(accounts, metering, billing, as_of)
    change = F.when(F.col("prior") != 0, F.col("change_pct")).otherwise(F.col("forecast_as_change"))
    return rows.select("account_id", "name", "mtd", "forecast", "prior_month", change.alias("change_pct"))


def storage_trend_as_written(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy storage row: forecast includes the prior month, baseline 30 days back, 1 byte per row if missing."""
    p = Period.of(as_of)
    back = p.as_of - dt.timedelta(days=30)
    rows = storage.where(F.col("usage_date") <= F.lit(p.as_of_date)).dropDuplicates()
    is_cur = (F.year("usage_date") == p.as_of_date.year) & (F.month("usage_date") == p.as_of_date.month)
    is_prior = (F.year("usage_date") == back.year) & (F.month("usage_date") == back.month)
    b = F.col("average_database_bytes")
    zero = F.lit(0).cast("decimal(24,0)")
    sums = rows.groupBy("account_id").agg(
        F.sum(F.when(is_cur, b).otherwise(zero)).alias("s"),
        F.count(F.when(is_cur, b)).alias("cnt"),
        F.max(F.when(is_cur, F.col("usage_date"))).alias("last_day"),
        F.sum(F.when(is_prior, b).otherwise(zero)).alias("prior_sum"),
        F.count(F.when(is_prior, F.lit(1))).alias("prior_rows"),
        F.count(F.lit(1)).alias("n"),
    )
    has_prior = F.col("prior_rows") > 0
    prior = F.when(has_prior, F.col("prior_sum")).otherwise(F.col("n").cast("decimal(24,0)")).cast("decimal(30,0)")
    cnt = F.col("cnt").cast("decimal(20,0)")
    days = F.datediff(F.lit(p.month_end), F.col("last_day")).cast("decimal(10,0)")
    # F1 * cnt = S * (cnt + days); F = F1 + P, so F * cnt = S * (cnt + days) + P * cnt.
    fnum = F.when(F.col("cnt") > 0, F.col("s") * (cnt + days) + prior * cnt).otherwise(prior)
    fden = F.when(F.col("cnt") > 0, cnt).otherwise(F.lit(1).cast("decimal(20,0)"))
    return sums.select(
        "account_id",
        F.lit(STORAGE_LABEL).alias("label"),
        round_div(F.col("s"), F.lit(GIB_BYTES), 3, scale=0).alias("mtd"),
        round_div(fnum, fden * F.lit(GIB_BYTES), 3, scale=0).alias("forecast"),
        round_div(prior, F.lit(GIB_BYTES), 3, scale=0).alias("prior_month"),
        round_div((fnum - prior * fden) * F.lit(100).cast("decimal(3,0)"), prior * fden, 1, scale=0).alias("change_pct"),
    )


def spend_trend_as_written(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy total row per organization: month-to-date against a rolling prior window."""
    p = Period.of(as_of)
    lower = add_months(p.as_of, -2)
    upper = add_months(p.as_of, -1)
    prior_first = lower.date() + dt.timedelta(days=1)
    prior_last = upper.date() if upper.time() != dt.time(0) else upper.date() - dt.timedelta(days=1)
    trailing_first = p.trailing_first_date(30)
    rows = billing.where(F.col("usage_date") <= F.lit(p.as_of_date)).where(
        F.col("organization_name").isNotNull()
    ).dropDuplicates()
    d = F.col("usage_date")
    amt = F.col("usage_in_currency")
    zero = F.lit(0).cast("decimal(18,6)")
    sums = rows.groupBy("organization_name").agg(
        F.sum(F.when(d >= F.lit(p.month_start), amt)).alias("mtd_exact"),
        F.sum(F.when(d >= F.lit(trailing_first), amt).otherwise(zero)).alias("trailing"),
        F.sum(F.when((d >= F.lit(prior_first)) & (d <= F.lit(prior_last)), amt).otherwise(zero)).alias("prior"),
    )
    mtd = round_half_away(F.col("mtd_exact"), 2)
    days = F.lit(30).cast("decimal(4,0)")
    left = F.lit(p.n - p.d).cast("decimal(4,0)")
    return sums.select(
        "organization_name",
        F.lit(TOTAL_LABEL).alias("label"),
        mtd.alias("mtd"),
        round_div(mtd * days + F.col("trailing") * left, days, 2).alias("forecast"),
        round_half_away(F.col("prior"), 2).alias("prior_month"),
        round_div((mtd - F.col("prior")) * F.lit(100).cast("decimal(3,0)"), F.col("prior"), 1).alias("change_pct"),
    )


REPORT_COLUMNS = ["account_id", "section", "label", "mtd", "forecast", "prior_month", "change_pct"]


def _as_report(df: DataFrame, section: str, label: Column) -> DataFrame:
    return df.select(
        "account_id", F.lit(section).alias("section"), label.alias("label"),
        *[F.col(c).cast("decimal(38,3)").alias(c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )


def account_report_as_written(accounts, metering, storage, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy Format 1: the account row and, when the account has storage rows, the storage row."""
    compute = _as_report(account_trend_as_written(accounts, metering, billing, as_of), "compute", F.col("account_id"))
    st = storage_trend_as_written(storage, as_of).join(accounts.select("account_id"), "account_id", "inner")
    return compute.unionByName(_as_report(st, "storage", F.col("label")))


def resource_report_as_written(accounts, metering, storage, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy Format 2: organization total row, resource rows and storage row per account."""
    totals = spend_trend_as_written(billing, as_of)
    per_account = accounts.select("account_id", "organization_name").join(totals, "organization_name", "left")
    total = _as_report(per_account, "total", F.lit(TOTAL_LABEL))
    resources = all_resource_trend_as_written(accounts, metering, billing, as_of).join(
        accounts.select("account_id"), "account_id", "inner"
    )
    st = storage_trend_as_written(storage, as_of).join(accounts.select("account_id"), "account_id", "inner")
    return total.unionByName(_as_report(resources, "compute", F.col("name"))).unionByName(
        _as_report(st, "storage", F.col("label"))
    )


def format_trend_as_written(report: DataFrame, percent_digits: int = 6) -> DataFrame:
    """Fixed-width mask text: money ``999,999.00``, GiB ``999,999,999.000``, change ``999,999.0"%"``.

    ``percent_digits=5`` gives the narrower unpriced-report ``99,999.0"%"`` mask.
    """
    is_storage = F.col("section") == "storage"

    def money_or_gib(c):
        return F.when(is_storage, mask_number(F.col(c), 9, 3)).otherwise(mask_number(F.col(c), 6, 2))

    return report.select(
        "account_id", "section", "label",
        money_or_gib("mtd").alias("mtd_text"),
        money_or_gib("forecast").alias("forecast_text"),
        money_or_gib("prior_month").alias("prior_text"),
        mask_number(F.col("change_pct"), percent_digits, 1, "%").alias("change_text"),
    )


def report_feed_as_written(formatted: DataFrame) -> DataFrame:
    """Feed order under the legacy rules: descending by the padded forecast *text*.

    Units and mask widths mix, so wider GiB text and larger sums do not sort
    numerically.  Ties go to the label, and a NULL forecast comes first.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("forecast_text").desc_nulls_first(),
                                                  F.col("label").asc_nulls_last())
    return formatted.select(
        "account_id",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "label",
        F.col("forecast_text").alias("forecast"),
        F.col("change_text").alias("change"),
    )


def handler_digest_lines(feed: DataFrame) -> DataFrame:
    """Lines as the legacy chat renderer prints them: forecast unstripped, change stripped."""
    label = F.coalesce(F.col("label"), F.lit("None"))
    shown = F.when(label.endswith("(GB)"), F.coalesce(F.col("forecast"), F.lit("None"))).otherwise(
        F.concat(F.lit("$"), F.coalesce(F.col("forecast"), F.lit("None")))
    )
    line = F.concat_ws(" | ", ljust(label, LABEL_WIDTH), ljust(shown, FORECAST_WIDTH),
                       F.coalesce(strip_space(F.col("change")), F.lit("None")))
    return feed.select("account_id", "position", line.alias("line"))


def digests_as_written(report: DataFrame) -> DataFrame:
    """The legacy digest per account; one NULL change fails the account's whole message."""
    feed = report_feed_as_written(format_trend_as_written(report))
    failed = F.max(F.col("change").isNull()).over(Window.partitionBy("account_id"))
    sendable = feed.withColumn("failed", failed).where(~F.col("failed"))
    lines = handler_digest_lines(sendable).groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "line")))["line"].alias("lines"))
    text = F.concat(F.array(F.lit(HEADER), F.lit(DIVIDER)), F.col("lines"), F.array(F.lit(FOOTER)))
    return lines.select("account_id", F.array_join(text, "\n").alias("text"))


def notify_resource_report_as_written(accounts, metering, storage, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy daily notification: as-written report, text-sorted feed, handler digest, payloads."""
    return webhook_payloads(digests_as_written(resource_report_as_written(accounts, metering, storage, billing, as_of)))


def draft_usage_reports_as_written(accounts, metering, storage, billing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both unpriced reports as the draft script prints them: its own arithmetic and number masks.

    Credits count 1 each.  The resource report's total row is the organization's
    billed spend over the month ending at ``as_of``, as month-to-date and forecast
    alike.  Changes of compute rows have the narrower mask.
    """
    p = Period.of(as_of)
    month = (F.col("usage_date") >= F.lit(p.trailing_month_first_date())) & (F.col("usage_date") <= F.lit(p.as_of_date))
    spend = billing.where(month).dropDuplicates().groupBy("organization_name").agg(
        round_half_away(F.sum("usage_in_currency"), 2).alias("mtd"))
    none = F.lit(None).cast("decimal(38,2)")
    owners = accounts.select("account_id", "organization_name")
    total = owners.join(spend, "organization_name", "left").withColumns(
        {"forecast": F.col("mtd"), "prior_month": none, "change_pct": none})
    account = account_report_as_written(accounts, metering, storage, None, as_of)
    resources = all_resource_trend_as_written(accounts, metering, None, as_of).join(accounts.select("account_id"), "account_id")
    rows = account.withColumn("report", F.lit("account")).unionByName(
        _as_report(total, "total", F.lit(TOTAL_LABEL)).unionByName(_as_report(resources, "compute", F.col("name")))
        .unionByName(account.where("section = 'storage'")).withColumn("report", F.lit("resource")))
    storage_row = F.col("section") == "storage"
    amount = lambda c: F.when(storage_row, mask_number(F.col(c), 9, 3)).otherwise(mask_number(F.col(c), 6, 2))
    change = F.when(storage_row, mask_number(F.col("change_pct"), 6, 1, "%")).otherwise(mask_number(F.col("change_pct"), 5, 1, "%"))
    return rows.select("report", "account_id", "section", "label", amount("mtd").alias("mtd"), amount("forecast").alias("forecast"),
                       amount("prior_month").alias("prior_month"), change.alias("change"))
