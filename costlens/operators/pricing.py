"""Price per credit from the service level on the newest billing day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period

# Price per credit by service level: 2 for exactly "Standard"; any other level,
# including NULL, pays the default of 3.7.
DEFAULT_RATES = {"Standard": 2}
DEFAULT_RATE = 3.7
RATE_TYPE = "decimal(10,2)"


def rate_for_level(level: Column, rates: Mapping[str, float] = DEFAULT_RATES,
                   default_rate: float = DEFAULT_RATE) -> Column:
    """Exact, case- and space-sensitive lookup; NULL or unknown levels get the default."""
    expr = None
    for name, value in rates.items():
        cond = level == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    default = F.lit(default_rate)
    out = default if expr is None else expr.otherwise(default)
    return out.cast(RATE_TYPE)


def newest_level(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the newest usage_date and the greatest non-NULL level on it.

    Struct ``max`` orders by date first and then by level with NULL lowest, so
    a NULL level wins only when every row of the newest date is NULL.  String
    comparison is by UTF-8 bytes, so ``'standard' > 'Standard ' > 'Standard'``.
    """
    newest = F.max(F.struct("usage_date", "service_level")).alias("m")
    return rows.groupBy(key).agg(newest).select(
        key,
        F.col("m.usage_date").alias("latest_usage_date"),
        F.col("m.service_level").alias("service_level"),
    )


def latest_service_level(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account's service level on its newest billing day up to ``as_of``."""
    p = Period.of(as_of)
    rows = billing.where(F.col("usage_date") <= F.lit(p.as_of_date)).where(
        F.col("account_id").isNotNull()
    )
    return newest_level(rows.select("account_id", "usage_date", "service_level"), "account_id")


def credit_rate(billing: DataFrame, as_of=DEFAULT_AS_OF, rates: Mapping[str, float] = DEFAULT_RATES,
                default_rate: float = DEFAULT_RATE) -> DataFrame:
    """``(account_id, service_level, rate)``; accounts without billing rows have no row."""
    levels = latest_service_level(billing, as_of)
    return levels.select(
        "account_id",
        "service_level",
        rate_for_level(F.col("service_level"), rates, default_rate).alias("rate"),
    )


def organization_credit_rate(accounts: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                             rates: Mapping[str, float] = DEFAULT_RATES,
                             default_rate: float = DEFAULT_RATE) -> DataFrame:
    """One price per organization from the newest billing row of the whole organization.

    Organizations listed in ``accounts`` without any billing row get rate 0.
    """
    p = Period.of(as_of)
    rows = billing.where(F.col("usage_date") <= F.lit(p.as_of_date)).where(
        F.col("organization_name").isNotNull()
    )
    levels = newest_level(rows.select("organization_name", "usage_date", "service_level"),
                          "organization_name")
    orgs = accounts.select("organization_name").where(F.col("organization_name").isNotNull()).distinct()
    joined = orgs.join(levels, "organization_name", "left")
    rate = F.when(F.col("latest_usage_date").isNull(), F.lit(0).cast(RATE_TYPE)).otherwise(
        rate_for_level(F.col("service_level"), rates, default_rate)
    )
    return joined.select("organization_name", "service_level", rate.alias("rate"))
