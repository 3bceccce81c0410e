"""Budget alerts from the stream: the same however deliveries are cut into runs, and never withdrawn or repeated."""

import datetime as dt
import os
from decimal import Decimal

from conftest import sf_dir
from pyspark.sql import functions as F

from costlens.sources.tables import METERING_HISTORY, SCHEMAS, read_table
from costlens.streaming.budget_stream import streaming_budget_alerts

AS_OF = "2024-03-31 23:59:59.999999"


def delivery(spark, folder, rows):
    """Add one file of metering: resource, day of March, credits, and day of delivery."""
    made = []
    for entity, day, credits, delivered in rows:
        start = dt.datetime(2024, 3, day, 8)
        made.append(("A", "WAREHOUSE", start, start + dt.timedelta(hours=1), entity, "W", None, None,
                     None if credits is None else Decimal(str(credits)), dt.datetime(2024, 3, delivered, 12)))
    spark.createDataFrame(made, METERING_HISTORY).coalesce(1).write.mode("append").parquet(folder)


def exports(spark, root, limit):
    """Exports with one account on the Standard level (2 per credit) and a limit for it and for its organization."""
    day = dt.date(2024, 3, 1)
    rows = {
        "budgets": [(1, "ORG", "A", day, Decimal(limit)), (2, "ORG", None, day, Decimal(2 * limit))],
        "accounts": [("A", "main", "ORG", "EU", "STANDARD", None, None, None)],
        "currency_usage_daily": [("A", "ORG", 1, "main", "EU", "Standard", day, "compute", "USD", Decimal(1), Decimal(1), "capacity")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_alert_stays_after_a_lower_restatement_and_comes_once(spark, tmp_path):
    root = exports(spark, str(tmp_path / "exports"), 100)
    arriving = str(tmp_path / "arriving")
    run = lambda: [tuple(r) for r in streaming_budget_alerts(spark, root, AS_OF, str(tmp_path / "state"), location=arriving).collect()]
    delivery(spark, arriving, [(1, 1, 30, 2), (1, 1, 30, 2), (2, 1, None, 2), (1, 2, 20, 3)])
    assert run() == []                                                     # 50 credits cost exactly the limit
    delivery(spark, arriving, [(1, 2, 20, 4), (2, 1, 5, 5), (1, 3, 1, 6)])
    first = ("account", "A", 1, Decimal(100), dt.datetime(2024, 3, 5, 12), Decimal(110))
    assert run() == [first]
    delivery(spark, arriving, [(1, 1, 1, 7)])
    assert run() == [first] == run()
    delivery(spark, arriving, [(3, 9, 90, 10)])
    assert sorted(run()) == [first, ("organization", "ORG", 2, Decimal(200), dt.datetime(2024, 3, 10, 12), Decimal(234))]


def test_runs_over_parts_equal_one_run(spark, tmp_path):
    data = sf_dir("sf0.001")
    metering = read_table(spark, data, "metering_history")
    arriving = str(tmp_path / "arriving")
    cuts = ["2000-01-01", "2024-03-09", "2024-03-20", "2024-03-27", "2100-01-01"]
    for low, high in zip(cuts, cuts[1:]):
        part = metering.where(F.col("inserted_at").between(F.lit(low).cast("timestamp_ntz"), F.lit(high).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(arriving)
        in_parts = streaming_budget_alerts(spark, data, AS_OF, str(tmp_path / "parts"), location=arriving)
    whole = streaming_budget_alerts(spark, data, AS_OF, str(tmp_path / "whole"))
    assert sorted(map(tuple, in_parts.collect())) == sorted(map(tuple, whole.collect())) and whole.count() > 0
