"""Alerts on budgets: forecasts held against monthly limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.operators.compute import account_trend


def budgets_in_force(budgets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newest entry per target up to ``as_of``: ``scope, target, budget_id, monthly_amount``.

    An entry without an account applies to its whole organization.  A later
    entry replaces an earlier one, and one without an amount withdraws the limit.
    """
    day = Period.of(as_of).as_of_date
    of_account = F.col("account_id").isNotNull()
    return (
        budgets.where(F.col("valid_from") <= F.lit(day))
        .groupBy(F.when(of_account, "account").otherwise("organization").alias("scope"),
                 F.coalesce("account_id", "organization_name").alias("target"))
        .agg(F.max(F.struct("valid_from", "budget_id", "monthly_amount")).alias("b"))
        .select("scope", "target", "b.budget_id", "b.monthly_amount").where("monthly_amount is not null")
    )


def budget_threshold_alerts(budgets: DataFrame, accounts: DataFrame, metering: DataFrame, billing: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts and organizations whose priced month-end forecast exceeds the budget in force.

    An organization's cost is the sum over its listed accounts.  Accounts
    without usage or without a price count as 0.
    """
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(38,2)").alias(name)
    trend = account_trend(metering, billing, as_of).select("account_id", zero("mtd"), zero("forecast"))
    own = trend.select(F.lit("account").alias("scope"), F.col("account_id").alias("target"), "mtd", "forecast")
    whole = (
        accounts.select("account_id", "organization_name").join(trend, "account_id")
        .groupBy(F.lit("organization").alias("scope"), F.col("organization_name").alias("target"))
        .agg(F.sum("mtd").alias("mtd"), F.sum("forecast").alias("forecast"))
    )
    costs = own.unionByName(whole)
    return (
        budgets_in_force(budgets, as_of).join(costs, ["scope", "target"], "left")
        .select("scope", "target", "budget_id", "monthly_amount", zero("mtd"), zero("forecast"))
        .where("forecast > monthly_amount")
        .withColumn("overrun", (F.col("forecast") - F.col("monthly_amount")).cast("decimal(38,2)"))
    )
