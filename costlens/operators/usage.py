"""Usage breakdowns beyond the two reports: rollups, shares, profiles, rankings.

All are aggregates over merged metering, storage or billing.  Windows are
partitioned by account or resource and hold that key's *aggregated* rows
(resources, months or billing days), never its raw usage rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.functions.numbers import (
    CREDIT_TYPE,
    GIB_BYTES,
    month_key,
    round_div,
    round_half_away,
    safe_ratio,
    small_int,
    zero_if_null,
)
from costlens.operators.compute import (
    account_trend,
    all_resource_trend,
    merged_trend_window,
    merged_until,
    monthly_credits,
    period_credits,
)
from costlens.operators.merge import winning_credits
from costlens.operators.pricing import DEFAULT_RATE, DEFAULT_RATES, rate_for_level


def metering_daily_rollup(merged: DataFrame) -> DataFrame:
    """Per (account, service type, entity, day): credit sums, metered hours and the day's name.

    The name is the one on the latest start time of the day.  Input is
    merged metering; summing the output over days equals summing the input.
    """
    day = F.to_date("start_time").alias("usage_date")
    out = merged.groupBy("account_id", "service_type", "entity_id", day).agg(
        F.max(F.struct("start_time", "name")).alias("latest"),
        *[F.sum(zero_if_null(F.col(c))).cast(CREDIT_TYPE).alias(c)
          for c in ("credits_used_compute", "credits_used_cloud_services", "credits_used")],
        F.count(F.lit(1)).alias("hours"),
    )
    return out.select(
        "account_id", "service_type", "entity_id", "usage_date",
        F.col("latest.name").alias("name"),
        "credits_used_compute", "credits_used_cloud_services", "credits_used", "hours",
    )


def service_type_monthly_credits(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credits per account, month and service type, with the number of distinct entities."""
    merged = merged_until(metering, as_of)
    out = merged.groupBy("account_id", month_key(F.col("start_time")).alias("month_key"), "service_type").agg(
        *[F.sum(zero_if_null(F.col(c))).cast(CREDIT_TYPE).alias(c)
          for c in ("credits_used_compute", "credits_used_cloud_services", "credits_used")],
        F.countDistinct("entity_id").alias("entities"),
    )
    return out


def cloud_services_share(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cloud-services share of each account's monthly compute plus cloud-services credits."""
    m = monthly_credits(metering, as_of)
    compute = F.col("credits_used_compute")
    cloud = F.col("credits_used_cloud_services")
    return m.select(
        "account_id",
        "month_key",
        compute.alias("compute"),
        cloud.alias("cloud_services"),
        safe_ratio(cloud, compute + cloud).alias("share"),
    )


def storage_daily_totals(storage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored GiB per account and day across its databases (days without rows are absent)."""
    p = Period.of(as_of)
    per_db = storage.where(F.col("usage_date") <= F.lit(p.as_of_date)).groupBy(
        "account_id", "database_id", "usage_date"
    ).agg(
        F.max("average_database_bytes").alias("bytes"),
        F.max(zero_if_null(F.col("average_failsafe_bytes"))).alias("failsafe"),
    )
    out = per_db.groupBy("account_id", "usage_date").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("failsafe").alias("failsafe"),
        F.count(F.when(F.col("bytes") != 0, F.lit(1))).alias("databases"),
    )
    return out.select(
        "account_id",
        "usage_date",
        round_div(F.col("bytes"), F.lit(GIB_BYTES), 3, scale=0).alias("database_gib"),
        round_div(F.col("failsafe"), F.lit(GIB_BYTES), 3, scale=0).alias("failsafe_gib"),
        F.col("databases").cast("bigint").alias("databases"),
    )


def metering_billing_reconciliation(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Metered credits against billed compute and cloud-services units and money per account-month."""
    p = Period.of(as_of)
    metered = monthly_credits(metering, as_of).select("account_id", "month_key", "credits_used")
    billed_rows = billing.where(
        (F.col("usage_date") <= F.lit(p.as_of_date)) & F.col("usage_type").isin("compute", "cloud services")
    ).dropDuplicates()
    billed = billed_rows.groupBy("account_id", month_key(F.col("usage_date")).alias("month_key")).agg(
        F.sum("usage").alias("units"), F.sum("usage_in_currency").alias("amount")
    )
    joined = metered.join(billed, ["account_id", "month_key"], "full_outer")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("decimal(38,9)")
    credits = F.coalesce(F.col("credits_used"), F.lit(0)).cast(CREDIT_TYPE)
    return joined.select(
        "account_id",
        "month_key",
        credits.alias("metered_credits"),
        units.alias("billed_units"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,6)").alias("billed_amount"),
        (credits.cast("decimal(30,9)") - units.cast("decimal(30,9)")).cast("decimal(38,9)").alias("unit_gap"),
        safe_ratio(F.col("amount"), F.col("units")).alias("implied_price"),
    )


def daily_levels(billing: DataFrame) -> DataFrame:
    """Per account and billing date the greatest non-NULL level (dates with only NULLs dropped)."""
    return (
        billing.where(F.col("service_level").isNotNull())
        .groupBy("account_id", "usage_date")
        .agg(F.max("service_level").alias("service_level"))
    )


def service_level_history(billing: DataFrame) -> DataFrame:
    """Periods of consecutive billing dates on one service level (gaps allowed).

    A date starts a period when its level differs from the previous billing
    date's; a running count of starts numbers the periods.  Each window holds
    one account's billing dates.
    """
    days = daily_levels(billing)
    by_account = Window.partitionBy("account_id").orderBy("usage_date")
    changed = F.coalesce(F.lag("service_level").over(by_account) != F.col("service_level"), F.lit(True))
    flagged = days.withColumn("starts", F.when(changed, 1).otherwise(0))
    islands = flagged.withColumn("period", F.sum("starts").over(by_account.rowsBetween(Window.unboundedPreceding, 0)))
    out = islands.groupBy("account_id", "period").agg(
        F.first("service_level").alias("service_level"),
        F.min("usage_date").alias("valid_from"),
        F.max("usage_date").alias("valid_to"),
        F.count(F.lit(1)).alias("billing_days"),
    )
    return out.select(
        "account_id", "service_level", "valid_from", "valid_to", F.col("billing_days").cast("int").alias("billing_days")
    )


def organization_monthly_rollup(accounts: DataFrame, metering: DataFrame, storage: DataFrame,
                                billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credits, storage GiB-days and spend per organization and month across its accounts."""
    p = Period.of(as_of)
    credits = monthly_credits(metering, as_of).select("account_id", "month_key", F.col("credits_used").alias("credits"))
    stored = (
        storage.where(F.col("usage_date") <= F.lit(p.as_of_date))
        .groupBy("account_id", "database_id", "usage_date")
        .agg(F.max("average_database_bytes").alias("bytes"))
        .groupBy("account_id", month_key(F.col("usage_date")).alias("month_key"))
        .agg(F.sum("bytes").alias("bytes"))
    )
    spent = (
        billing.where(F.col("usage_date") <= F.lit(p.as_of_date))
        .dropDuplicates()
        .groupBy("account_id", month_key(F.col("usage_date")).alias("month_key"))
        .agg(F.sum("usage_in_currency").alias("spend"))
    )
    per_account = credits.join(stored, ["account_id", "month_key"], "full_outer").join(
        spent, ["account_id", "month_key"], "full_outer"
    )
    orgs = accounts.select("account_id", "organization_name").where(F.col("account_id").isNotNull())
    out = per_account.join(orgs, "account_id", "inner").groupBy("organization_name", "month_key").agg(
        F.sum(zero_if_null(F.col("credits"))).alias("credits"),
        F.sum(zero_if_null(F.col("bytes"))).alias("bytes"),
        F.sum(zero_if_null(F.col("spend"))).alias("spend"),
        F.countDistinct("account_id").alias("accounts"),
    )
    return out.select(
        "organization_name",
        "month_key",
        F.col("credits").cast(CREDIT_TYPE).alias("credits_used"),
        round_div(F.col("bytes"), F.lit(GIB_BYTES), 3, scale=0).alias("storage_gib_days"),
        round_half_away(F.col("spend"), 2).alias("spend"),
        F.col("accounts").cast("bigint").alias("accounts"),
    )


def hourly_usage_profile(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credits by hour of day over the prior calendar month, all 24 hours per account."""
    p = Period.of(as_of)
    window = (F.col("start_time") >= ts_lit(p.prior_start_ts)) & (F.col("start_time") < ts_lit(p.month_start_ts))
    merged = winning_credits(metering.where(window))
    sums = merged.groupBy("account_id", F.hour("start_time").alias("hour_of_day")).agg(
        F.sum(zero_if_null(F.col("credits_used"))).alias("credits")
    )
    hours = sums.select("account_id").distinct().select(
        "account_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    full = hours.join(sums, ["account_id", "hour_of_day"], "left").withColumn(
        "credits", F.coalesce(F.col("credits"), F.lit(0)).cast(CREDIT_TYPE)
    )
    total = F.sum("credits").over(Window.partitionBy("account_id"))
    days = p.prior_end.day
    return full.select(
        "account_id",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        F.col("credits").alias("credits_used"),
        (F.col("credits").cast("double") / F.lit(float(days))).alias("avg_per_day"),
        safe_ratio(F.col("credits"), total).alias("share"),
    )


def idle_resources(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resources with prior-month credits above 0 and no credits so far this month."""
    p = Period.of(as_of)
    merged = merged_trend_window(metering, p)
    sums = period_credits(merged, p, ["account_id", "name"])
    last = merged.groupBy("account_id", "name").agg(F.max("start_time").alias("last_start_time"))
    idle = sums.where((F.col("prior_credits") > 0) & (F.col("cur_credits") == 0))
    return idle.join(last, [idle.account_id == last.account_id, idle.name.eqNullSafe(last.name)], "left").select(
        idle.account_id,
        idle.name,
        F.col("prior_credits").cast(CREDIT_TYPE).alias("prior_credits"),
        "last_start_time",
    )


def top_resources_by_forecast(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5,
                              rates: Mapping[str, float] = DEFAULT_RATES,
                              default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The ``k`` resources per account with the largest priced month-end forecast.

    A top-k window (Spark plans it as a group limit) per account over that
    account's resource rows.
    """
    rows = all_resource_trend(metering, billing, as_of, rates, default_rate).where(F.col("forecast").isNotNull())
    w = Window.partitionBy("account_id").orderBy(F.col("forecast").desc(), F.col("name").asc_nulls_last())
    ranked = rows.withColumn("resource_rank", F.row_number().over(w)).where(F.col("resource_rank") <= k)
    return ranked.select(
        "account_id", F.col("resource_rank").cast("int").alias("resource_rank"), "name", "forecast", "change_pct"
    )


def cost_change_attribution(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each resource's share of its account's forecast-versus-prior credit change."""
    p = Period.of(as_of)
    sums = period_credits(merged_trend_window(metering, p), p, ["account_id", "name"])
    # delta * d, kept exact; the delta itself is this divided by d.
    scaled = F.col("cur_credits") * small_int(p.n) - F.col("prior_credits") * small_int(p.d)
    with_delta = sums.withColumn("scaled_delta", scaled)
    total = F.sum("scaled_delta").over(Window.partitionBy("account_id"))
    return with_delta.select(
        "account_id",
        "name",
        round_div(F.col("scaled_delta"), small_int(p.d), 6).alias("delta_credits"),
        safe_ratio(F.col("scaled_delta"), total).alias("share_of_change"),
    )


def monthly_cost_history(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                         rates: Mapping[str, float] = DEFAULT_RATES,
                         default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Closed-month compute cost priced at the rate in force at each month's end.

    An as-of lookup without a range join: each account's billing months carry
    the level of their newest billing day; credit months and billing months are
    unioned and the newest level up to each month is carried forward with
    ``last(..., ignorenulls)`` over the account's months.
    """
    p = Period.of(as_of)
    credits = monthly_credits(metering, as_of).where(F.col("month_key") < F.lit(p.month_key))
    newest_per_month = (
        billing.where(F.col("usage_date") <= F.lit(p.as_of_date))
        .select("account_id", "usage_date", "service_level")
        .groupBy("account_id", month_key(F.col("usage_date")).alias("month_key"))
        .agg(F.max(F.struct("usage_date", "service_level")).alias("newest"))
    )
    marks = newest_per_month.select(
        "account_id", "month_key", F.lit(True).alias("billed"), F.col("newest.service_level").alias("level"),
        F.lit(None).cast(CREDIT_TYPE).alias("credits_used"), F.lit(False).alias("is_credit"),
    ).unionByName(
        credits.select(
            "account_id", "month_key", F.lit(None).cast("boolean").alias("billed"),
            F.lit(None).cast("string").alias("level"), "credits_used", F.lit(True).alias("is_credit"),
        )
    )
    # Billing marks sort before the credit row of the same month (is_credit false first).
    w = Window.partitionBy("account_id").orderBy("month_key", "is_credit").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.select(
        "*",
        F.last("billed", ignorenulls=True).over(w).alias("has_billing"),
        F.last(F.when(F.col("billed"), F.struct("level")), ignorenulls=True).over(w).alias("carried"),
    ).where("is_credit")
    rate = F.when(F.col("has_billing"), rate_for_level(F.col("carried.level"), rates, default_rate))
    return carried.select(
        "account_id",
        "month_key",
        "credits_used",
        rate.alias("rate"),
        round_half_away(F.col("credits_used").cast("decimal(24,6)") * rate.cast("decimal(6,2)"), 2).alias("cost"),
    )


def cost_spike_alerts(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF, threshold_pct: float = 25.0,
                      rates: Mapping[str, float] = DEFAULT_RATES, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Accounts and resources whose month-end forecast cost exceeds last month's by ``threshold_pct`` or more.

    The alerting view of the trend reports: one row per account (level
    ``account``, label = account_id) and per resource (level ``resource``,
    label = name) whose forecast cost grows by the threshold, with the increase.
    Those without cost last month alert as soon as they cost anything; their
    ``change_pct`` is NULL.  Accounts without a rate have no costs to compare.
    """
    factor = F.lit(str(1 + Decimal(str(threshold_pct)) / 100)).cast("decimal(10,4)")
    accounts = account_trend(metering, billing, as_of, rates, default_rate).select(
        "account_id", F.lit("account").alias("level"), F.col("account_id").alias("label"),
        "forecast", "prior_month", "change_pct",
    )
    resources = all_resource_trend(metering, billing, as_of, rates, default_rate).select(
        "account_id", F.lit("resource").alias("level"), F.col("name").alias("label"),
        "forecast", "prior_month", "change_pct",
    )
    both = accounts.unionByName(resources)
    grown = F.col("forecast") >= F.col("prior_month").cast("decimal(24,2)") * factor
    return both.where(grown & ((F.col("prior_month") != 0) | (F.col("forecast") > 0))).select(
        "account_id", "level", "label", "forecast", "prior_month", "change_pct",
        (F.col("forecast") - F.col("prior_month")).cast("decimal(38,2)").alias("increase"),
    )
