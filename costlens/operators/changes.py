"""Which account-days a delivery of metering changed, and by how much.

Loads are told apart by the date of ``inserted_at``.  The state after a load is the
merged metering of all rows delivered until then, so a load that only repeats known
rows leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numbers import zero_if_null
from costlens.operators.merge import MERGE_KEY, METERING_COLUMNS, VERSION_ORDER, mark_merged

CHANGE_SCHEMA = ("load_date date, account_id string, usage_date date, added long, restated long, "
                 "credits_before decimal(38,6), credits_after decimal(38,6)")
CHANGE_COLUMNS = [c.split()[0] for c in CHANGE_SCHEMA.split(", ")]


def merge_deliveries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The merged rows of ``stored`` and ``incoming``, each with the deliveries that it was chosen from.

    ``stored`` holds merged rows and ``incoming`` raw ones.  ``was_stored`` says whether the winning row
    was stored before, and ``others`` lists the interval's different other versions, of which most have
    none.  Rows move once: they are dealt out by ranges of days and intervals, so the result can be stored
    by day as it lies, and a large day spreads over several tasks.
    """
    both = stored.withColumn("was_stored", F.lit(True)).unionByName(incoming.withColumn("was_stored", F.lit(False)))
    by_interval = ["usage_date", *MERGE_KEY]
    placed = both.withColumn("usage_date", F.to_date("start_time")).repartitionByRange(*by_interval)
    interval = Window.partitionBy(*by_interval)
    newest_first = interval.orderBy(*[F.col(c).desc_nulls_last() for c in [*VERSION_ORDER, "was_stored"]])
    ranked = placed.withColumn("place", F.row_number().over(newest_first))
    other = F.when(F.col("place") > 1, F.struct("was_stored", *VERSION_ORDER))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = ranked.withColumn("others", F.collect_set(other).over(whole)).where("place = 1")
    return mark_merged(merged.select("usage_date", *METERING_COLUMNS, "was_stored", "others"))


def changes_of_merge(merged: DataFrame) -> DataFrame:
    """The log of changes (see :func:`change_log`) of a merge, from the rows that :func:`merge_deliveries` made."""
    alone = F.size("others") == 0
    once = merged.where(alone).select(
        "account_id", "usage_date", F.when(~F.col("was_stored"), F.to_date("inserted_at")).alias("load_date"),
        F.when(F.col("was_stored"), True).alias("known"), F.lit(1).alias("added"), F.lit(0).alias("restated"),
        zero_if_null(F.col("credits_used")).cast("decimal(28,6)").alias("more"))
    winner = F.array(F.struct("was_stored", *VERSION_ORDER))
    versions = merged.where(~alone).select(*MERGE_KEY, F.explode(F.concat("others", winner)).alias("v")).select(*MERGE_KEY, "v.*")
    several = _interval_changes(versions.where("was_stored"), versions.where("not was_stored"))
    return _by_account_day(once.unionByName(several))


def change_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per load, account and usage day that ``incoming`` changes in the merged rows ``stored``.

    ``added`` counts new intervals and ``restated`` those of which anything but the
    delivery time changed; the credits are the account-day's sums before and after
    the load.  Versions are compared per interval, so no task holds an account.
    """
    return _by_account_day(_interval_changes(stored, incoming))


def _interval_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """What each load changed in each interval; stored rows come first, marked as ``known``."""
    version = F.max(F.struct(*VERSION_ORDER)).alias("version")
    loads = incoming.groupBy(*MERGE_KEY, F.to_date("inserted_at").alias("load_date")).agg(version)
    known = stored.groupBy(*MERGE_KEY).agg(version).withColumn("load_date", F.lit(None).cast("date")).withColumn("known", F.lit(True))
    # What was stored comes before every load, also before rows without a delivery time.
    order = Window.partitionBy(*MERGE_KEY).orderBy(F.col("known").desc_nulls_last(), F.col("load_date").asc_nulls_first())
    states = known.unionByName(loads, allowMissingColumns=True).withColumn(
        "after", F.max("version").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("before", F.lag("after").over(order))
    content = [c for c in VERSION_ORDER if c != "inserted_at"]
    same = F.struct(*[F.col(f"before.{c}") for c in content]).eqNullSafe(F.struct(*[F.col(f"after.{c}") for c in content]))
    added = F.col("before").isNull()
    credits = lambda state: zero_if_null(F.col(f"{state}.credits_used")).cast("decimal(28,6)")
    return states.select(
        "account_id", F.to_date("start_time").alias("usage_date"), "load_date", "known",
        F.when(added, 1).otherwise(0).alias("added"), F.when(~added & ~same, 1).otherwise(0).alias("restated"),
        (credits("after") - credits("before")).cast("decimal(28,6)").alias("more"))


def _by_account_day(changes: DataFrame) -> DataFrame:
    """Changes of intervals summed per load, account and usage day, with the credits before and after each load."""
    days = changes.groupBy("account_id", "usage_date", "load_date", "known").agg(
        F.sum("added").alias("added"), F.sum("restated").alias("restated"), F.sum("more").alias("more"))
    by_day = Window.partitionBy("account_id", "usage_date").orderBy(
        F.col("known").desc_nulls_last(), F.col("load_date").asc_nulls_first())
    summed = days.withColumn("total", F.sum("more").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return summed.where(F.col("known").isNull() & (F.col("added") + F.col("restated") > 0)).select(
        "load_date", "account_id", "usage_date", "added", "restated",
        (F.col("total") - F.col("more")).cast("decimal(38,6)").alias("credits_before"),
        F.col("total").cast("decimal(38,6)").alias("credits_after"))
