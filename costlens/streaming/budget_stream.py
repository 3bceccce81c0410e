"""Budget alerts as metering arrives: each account or organization is reported once, when it passes its limit.

The stream keeps the version in force of every interval of the month as keyed state, so
a restated interval changes the cost by the difference and a repeated one by nothing.
Each micro-batch writes three folders of its own: what changed per account and delivery
time, the running cost of every target, and the alerts that it raised.  One replayed
after a failure starts from the same state and replaces the same folders.

Deliveries are expected in the order of ``inserted_at``: rows of one delivery time come
in one micro-batch, and a version older than the one in force is ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.dates import Period, ts_lit
from costlens.functions.numbers import round_half_away
from costlens.operators.budgets import budgets_in_force
from costlens.operators.pricing import credit_rate
from costlens.sources.storage_paths import default_warehouse, latest_version, path_exists
from costlens.sources.tables import read_table
from costlens.streaming.metering_stream import run_to_completion
from costlens.streaming.sources import read_export_stream

END_OF_MARCH = "2024-03-31 23:59:59.999999"
RESOURCE = ["account_id", "service_type", "entity_id"]
TARGET = ["scope", "target"]
INSTANT = "yyyy-MM-dd HH:mm:ss.SSSSSS"       # text in this form sorts by time
COST = "decimal(38,8)"
NO_CREDITS = np.iinfo(np.int64).min          # a version without credits: below every other, worth 0
CHANGE_SCHEMA = "account_id string, inserted_at string, micro_credits long"
ALERT_SCHEMA = ("scope string, target string, budget_id long, monthly_amount decimal(18,2), alerted_at timestamp_ntz, "
                "cost decimal(38,2)")


def _credit_changes(key: tuple, frames: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """How each new version of a resource's intervals changes its credits; keeps the versions in force."""
    columns = ["start", "inserted_at", "micro_credits"]
    new = pd.concat([frame[columns] for frame in frames]).assign(held=False)
    if state.exists:
        held = pd.DataFrame(dict(zip(columns, map(list, state.get)))).assign(held=True)
        new = pd.concat([held, new])
    versions = new.sort_values([*columns, "held"], ignore_index=True)
    # Versions before the one in force came too late to count.
    of_interval = versions.groupby("start")["held"]
    versions = versions[~of_interval.transform("max") | of_interval.cummax().astype(bool)]
    worth = versions["micro_credits"].replace(NO_CREDITS, 0)
    change = worth - worth.groupby(versions["start"]).shift(fill_value=0)
    in_force = versions.drop_duplicates("start", keep="last")
    state.update(tuple(in_force[c].tolist() for c in columns))
    changed = ~versions["held"] & (change != 0)
    yield pd.DataFrame({"account_id": key[0], "inserted_at": versions["inserted_at"][changed], "micro_credits": change[changed]})


def credit_changes_stream(metering: DataFrame, as_of=END_OF_MARCH) -> DataFrame:
    """Changes of the month's credits per account and delivery time, from a stream of metering deliveries."""
    p = Period.of(as_of)
    micro = (F.col("credits_used") * F.lit(10 ** 6)).cast("long")
    month = metering.where(F.col("start_time").between(ts_lit(p.month_start_ts), ts_lit(p.as_of)) & F.col("inserted_at").isNotNull())
    return month.select(
        *RESOURCE, F.date_format("start_time", INSTANT).alias("start"), F.date_format("inserted_at", INSTANT).alias("inserted_at"),
        F.coalesce(micro, F.lit(int(NO_CREDITS))).alias("micro_credits"),
    ).groupBy(*RESOURCE).applyInPandasWithState(
        _credit_changes, CHANGE_SCHEMA, "starts array<string>, inserted array<string>, micro array<long>", "append", "NoTimeout")


def budget_members(budgets: DataFrame, accounts: DataFrame, billing: DataFrame, as_of=END_OF_MARCH) -> DataFrame:
    """The accounts whose cost counts towards each budget in force, with their price per credit (0 without one)."""
    limits = budgets_in_force(budgets, as_of)
    own = limits.where("scope = 'account'").withColumn("account_id", F.col("target"))
    listed = accounts.select(F.col("organization_name").alias("target"), "account_id").distinct()
    whole = limits.where("scope = 'organization'").join(listed, "target", "left")
    rates = credit_rate(billing, as_of).select("account_id", "rate")
    return own.unionByName(whole).join(rates, "account_id", "left").withColumn("rate", F.coalesce("rate", F.lit(0).cast("decimal(10,2)")))


def running_costs(changes: DataFrame, members: DataFrame, before: DataFrame | None) -> DataFrame:
    """Every target's cost after ``changes``, and when and at what cost it first passed its limit.

    ``before`` is the result for the changes until then.  ``raised`` marks targets that
    pass their limit for the first time now.  Costs are summed by hour first and followed
    within each hour afterwards, so a large target spreads over as many tasks as hours.
    """
    credits = F.col("micro_credits").cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(6,6)")
    moves = (
        changes.join(members, "account_id").withColumn("hour", F.substring("inserted_at", 1, 13))
        .groupBy(*TARGET, "hour", "inserted_at").agg(F.sum(credits * F.col("rate")).cast(COST).alias("more"))
    )
    limits = members.select(*TARGET, "budget_id", "monthly_amount").distinct()
    if before is None:
        start = limits.select("*", F.lit(0).cast(COST).alias("total"), F.lit(None).cast("string").alias("alerted_at"),
                              F.lit(None).cast(COST).alias("cost"))
    else:
        start = before.select(*limits.columns, "total", "alerted_at", "cost")
    by_hour = Window.partitionBy(*TARGET).orderBy("hour")
    hours = moves.groupBy(*TARGET, "hour").agg(F.sum("more").alias("in_hour")).withColumn(
        "until_hour", F.sum("in_hour").over(by_hour) - F.col("in_hour"))
    in_hour = Window.partitionBy(*TARGET, "hour").orderBy("inserted_at")
    passed = (
        moves.withColumn("so_far", F.sum("more").over(in_hour)).join(hours, [*TARGET, "hour"])
        .join(start.select(*TARGET, "monthly_amount", "total"), TARGET)
        .withColumn("now", (F.col("total") + F.col("until_hour") + F.col("so_far")).cast(COST)).where("now > monthly_amount")
        .groupBy(*TARGET).agg(F.min("inserted_at").alias("passed_at"), F.min_by("now", "inserted_at").alias("passed_cost"))
    )
    sums = hours.groupBy(*TARGET).agg(F.sum("in_hour").alias("added"))
    raised = F.col("alerted_at").isNull() & F.col("passed_at").isNotNull()
    return start.join(sums, TARGET, "left").join(passed, TARGET, "left").select(
        *limits.columns, (F.col("total") + F.coalesce("added", F.lit(0))).cast(COST).alias("total"),
        F.coalesce("alerted_at", "passed_at").alias("alerted_at"), F.coalesce("cost", "passed_cost").alias("cost"), raised.alias("raised"))


def streaming_budget_alerts(spark: SparkSession, data_dir: str, as_of=END_OF_MARCH, warehouse: str | None = None,
                            max_files_per_trigger: int | None = None, location: str | None = None) -> DataFrame:
    """Accounts and organizations whose cost this month passed their budget, each with the delivery that did it.

    Runs the stream until all available input is processed and returns the alert
    table.  A later restatement withdraws no alert; a restart resumes and adds none twice.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    base = os.path.join(warehouse, "streams", f"budget_alerts_{Period.of(as_of).as_of:%Y%m%dT%H%M%S}")
    changes, costs, alerts = (os.path.join(base, name) for name in ("changes", "costs", "alerts"))
    members_path = os.path.join(base, "members")
    if not path_exists(spark, os.path.join(members_path, "_SUCCESS")):
        # Limits and prices stay those of the first start, so that a restart goes on with the same ones.
        budget_members(read_table(spark, data_dir, "budgets"), read_table(spark, data_dir, "accounts"),
                       read_table(spark, data_dir, "currency_usage_daily"), as_of).write.mode("overwrite").parquet(members_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = lambda table: os.path.join(table, f"batch_id={batch_id}")
        batch.groupBy("account_id", "inserted_at").agg(F.sum("micro_credits").alias("micro_credits")).write.mode("overwrite").parquet(
            own(changes))
        previous = latest_version(session, costs, before=batch_id)
        running_costs(session.read.parquet(own(changes)), session.read.parquet(members_path),
                      session.read.parquet(previous) if previous else None).write.mode("overwrite").parquet(own(costs))
        session.read.parquet(own(costs)).where("raised").select(
            *TARGET, "budget_id", "monthly_amount", F.col("alerted_at").cast("timestamp_ntz").alias("alerted_at"),
            round_half_away(F.col("cost"), 2).alias("cost")).write.mode("overwrite").parquet(own(alerts))

    metering = read_export_stream(spark, data_dir, "metering_history", max_files_per_trigger, location)
    run_to_completion(credit_changes_stream(metering, as_of), apply, os.path.join(base, "_checkpoint"))
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).drop("batch_id")
