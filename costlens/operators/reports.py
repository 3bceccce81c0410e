"""The two report layouts and their display text.

Format 1 (account report): per account one priced compute row and one
storage row.  Format 2 (resource report): per account the billed total row,
one priced row per resource and the storage row.  Both share one schema:
``account_id, section, label, unit, mtd, forecast, prior_month, change_pct``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.functions.text import grouped_number
from costlens.operators.compute import account_trend, all_resource_trend, credit_trend, credit_trend_by_resource
from costlens.operators.pricing import DEFAULT_RATE, DEFAULT_RATES
from costlens.operators.ranking import with_positions
from costlens.operators.spend import TOTAL_LABEL, spend_trailing_month, spend_trend
from costlens.operators.storage import STORAGE_LABEL, storage_trend

REPORT_NUMBER = "decimal(38,3)"
REPORT_COLUMNS = ["account_id", "section", "label", "unit", "mtd", "forecast", "prior_month", "change_pct"]


FIRST_SEEN_COLUMNS = ["account_id", "first_metering", "first_storage", "first_billing"]


def account_first_seen(metering: DataFrame, storage: DataFrame, billing: DataFrame) -> DataFrame:
    """Per account, the earliest metering start and the earliest storage and billing dates.

    One row per account.  Ingestion keeps this table current from newly loaded
    rows only (:func:`costlens.sources.ingest.update_first_seen`), so daily
    reports need not scan the whole usage history to list their accounts.
    """
    seen = (
        metering.where(F.col("account_id").isNotNull()).groupBy("account_id")
        .agg(F.min("start_time").alias("first_metering"))
        .join(storage.where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.min("usage_date").alias("first_storage")), "account_id", "full_outer")
        .join(billing.where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.min("usage_date").alias("first_billing")), "account_id", "full_outer")
    )
    return seen.select(*FIRST_SEEN_COLUMNS)


def active_accounts(metering: DataFrame, storage: DataFrame, billing: DataFrame,
                    as_of=DEFAULT_AS_OF, first_seen: DataFrame | None = None) -> DataFrame:
    """Every account seen in any usage input up to ``as_of``, with where it was seen.

    With a maintained ``first_seen`` table (see :func:`account_first_seen`) this
    reads one row per account.  Without it, each input contributes its
    distinct account ids up to ``as_of`` (a partial aggregate per input), so
    the union that is shuffled holds one row per account and input.
    """
    p = Period.of(as_of)
    if first_seen is not None:
        flags = [
            F.coalesce(F.col("first_metering") <= ts_lit(p.as_of), F.lit(False)).alias("in_metering"),
            F.coalesce(F.col("first_storage") <= F.lit(p.as_of_date), F.lit(False)).alias("in_storage"),
            F.coalesce(F.col("first_billing") <= F.lit(p.as_of_date), F.lit(False)).alias("in_billing"),
        ]
        rows = first_seen.select("account_id", *flags)
        return rows.where(F.col("in_metering") | F.col("in_storage") | F.col("in_billing"))

    def seen(df: DataFrame, cond: Column, flag: str) -> DataFrame:
        ids = df.where(cond & F.col("account_id").isNotNull()).select("account_id").distinct()
        return ids.select(
            "account_id",
            *[F.lit(flag == f).alias(f) for f in ("in_metering", "in_storage", "in_billing")],
        )

    union = (
        seen(metering, F.col("start_time") <= ts_lit(p.as_of), "in_metering")
        .unionByName(seen(storage, F.col("usage_date") <= F.lit(p.as_of_date), "in_storage"))
        .unionByName(seen(billing, F.col("usage_date") <= F.lit(p.as_of_date), "in_billing"))
    )
    return union.groupBy("account_id").agg(
        *[F.max(f).alias(f) for f in ("in_metering", "in_storage", "in_billing")]
    )


def _num(c) -> Column:
    return c.cast(REPORT_NUMBER)


def _storage_rows(accounts: DataFrame, storage: DataFrame, as_of) -> DataFrame:
    """One storage row per account; accounts without storage rows show 0, 0, 0 and no change."""
    st = storage_trend(storage, as_of)
    joined = accounts.join(st, "account_id", "left")
    has = F.col("label").isNotNull()
    zero = F.lit(0)
    return joined.select(
        "account_id",
        F.lit("storage").alias("section"),
        F.lit(STORAGE_LABEL).alias("label"),
        F.lit("gib").alias("unit"),
        *[_num(F.when(has, F.col(c)).otherwise(zero)).alias(c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )


def account_report(metering: DataFrame, storage: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                   rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE,
                   first_seen: DataFrame | None = None) -> DataFrame:
    """Format 1: exactly a compute row and a storage row for every active account."""
    accounts = active_accounts(metering, storage, billing, as_of, first_seen).select("account_id", "in_billing")
    trend = account_trend(metering, billing, as_of, rates, default_rate).withColumn("has_trend", F.lit(True))
    joined = accounts.join(trend, "account_id", "left")
    # Without a trend row: 0 when the account is billed (its rate is known), else NULL.
    fill = F.when(F.col("in_billing"), F.lit(0))

    def value(c):
        return _num(F.when(F.col("has_trend"), F.col(c)).otherwise(fill)).alias(c)

    compute = joined.select(
        "account_id",
        F.lit("compute").alias("section"),
        F.col("account_id").alias("label"),
        F.lit("currency").alias("unit"),
        value("mtd"),
        value("forecast"),
        value("prior_month"),
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )
    return compute.unionByName(_storage_rows(accounts.select("account_id"), storage, as_of))


def resource_report(metering: DataFrame, storage: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                    rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE,
                    total_label: str = TOTAL_LABEL, first_seen: DataFrame | None = None) -> DataFrame:
    """Format 2: the billed total row, one priced row per resource, and the storage row."""
    active = active_accounts(metering, storage, billing, as_of, first_seen)
    accounts = active.select("account_id")
    billed = active.where("in_billing").select("account_id")
    spend = spend_trend(billing, as_of, total_label, billed_keys=billed).withColumn("has_spend", F.lit(True))
    joined = accounts.join(spend.drop("label"), "account_id", "left")

    def value(c):
        return _num(F.when(F.col("has_spend"), F.col(c)).otherwise(F.lit(0))).alias(c)

    total = joined.select(
        "account_id",
        F.lit("total").alias("section"),
        F.lit(total_label).alias("label"),
        F.lit("currency").alias("unit"),
        value("mtd"),
        value("forecast"),
        value("prior_month"),
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )
    resources = all_resource_trend(metering, billing, as_of, rates, default_rate).select(
        "account_id",
        F.lit("compute").alias("section"),
        F.col("name").alias("label"),
        F.lit("currency").alias("unit"),
        *[_num(F.col(c)).alias(c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )
    return total.unionByName(resources).unionByName(_storage_rows(accounts, storage, as_of))


def value_text(c: str) -> Column:
    """Text of a report figure: 3 decimals for ``gib`` rows, else 2; NULL stays NULL."""
    # format_number takes a literal scale, so render both widths and pick one.
    return F.when(F.col(c).isNull(), F.lit(None).cast("string")).when(
        F.col("unit") == "gib", grouped_number(F.col(c), 3)
    ).otherwise(grouped_number(F.col(c), 2))


def change_text(c: str = "change_pct") -> Column:
    """A change in percent with 1 decimal and a trailing '%'; NULL stays NULL."""
    return F.concat(grouped_number(F.col(c), 1), F.lit("%"))


def format_trend(report: DataFrame) -> DataFrame:
    """Display text: thousands separators, 2 decimals for money, 3 for GiB-days, 1 and '%' for change.

    Values were rounded by the report; formatting only renders them.
    """
    return report.select(
        "account_id",
        "section",
        "label",
        value_text("mtd").alias("mtd_text"),
        value_text("forecast").alias("forecast_text"),
        value_text("prior_month").alias("prior_text"),
        change_text().alias("change_text"),
    )


def feed_order() -> list[Column]:
    """Total first; compute rows by forecast descending then label (NULLs last); storage last."""
    section_rank = F.when(F.col("section") == "total", 0).when(F.col("section") == "compute", 1).otherwise(2)
    return [
        section_rank.asc(),
        F.col("forecast").desc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]


def report_feed(report: DataFrame) -> DataFrame:
    """Ordered ``(position, label, forecast text, change text)`` rows per account.

    An account with millions of resources is ranked by many tasks (:func:`with_positions`).
    """
    return with_positions(report, "account_id", feed_order(), "position").select(
        "account_id",
        F.col("position").cast("int").alias("position"),
        "label",
        value_text("forecast").alias("forecast"),
        change_text().alias("change"),
    )


DRAFT_COLUMNS = ["report", "account_id", "section", "label", "mtd", "forecast", "prior_month", "change_pct"]


def draft_usage_reports(metering: DataFrame, storage: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpriced Format 1 and Format 2 in credits, with a trailing-month billed total row.

    Amounts are credits (2 decimals) and GiB-days (3 decimals); the total row
    is billed money over the calendar month ending at ``as_of``.
    """
    accounts = active_accounts(metering, storage, billing, as_of).select("account_id")
    trend = credit_trend(metering, as_of).withColumn("has_trend", F.lit(True))

    def filled(df, flag, c):
        return _num(F.when(F.col(flag), F.col(c)).otherwise(F.lit(0))).alias(c)

    compute = accounts.join(trend, "account_id", "left").select(
        "account_id", F.lit("compute").alias("section"), F.col("account_id").alias("label"),
        *[filled(None, "has_trend", c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )
    storage_rows = _storage_rows(accounts, storage, as_of).drop("unit")
    total_src = spend_trailing_month(billing, as_of).withColumn("has_spend", F.lit(True)).drop("label")
    total = accounts.join(total_src, "account_id", "left").select(
        "account_id", F.lit("total").alias("section"), F.lit(TOTAL_LABEL).alias("label"),
        filled(None, "has_spend", "mtd"), filled(None, "has_spend", "forecast"),
        F.lit(None).cast(REPORT_NUMBER).alias("prior_month"), F.lit(None).cast("decimal(38,1)").alias("change_pct"),
    )
    resources = credit_trend_by_resource(metering, as_of).select(
        "account_id", F.lit("compute").alias("section"), F.col("name").alias("label"),
        *[_num(F.col(c)).alias(c) for c in ("mtd", "forecast", "prior_month")],
        F.col("change_pct").cast("decimal(38,1)").alias("change_pct"),
    )
    account_report_rows = compute.unionByName(storage_rows).withColumn("report", F.lit("account"))
    resource_report_rows = total.unionByName(resources).unionByName(storage_rows).withColumn("report", F.lit("resource"))
    return account_report_rows.unionByName(resource_report_rows).select(*DRAFT_COLUMNS)
