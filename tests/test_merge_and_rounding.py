"""Merged metering against a brute-force merge, and exact rounded division against Python decimals."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from costlens.functions.numbers import round_div
from costlens.operators.merge import METERING_COLUMNS, merge_metering
from costlens.sources.tables import METERING_HISTORY


def _rows():
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(hours=rnd.randrange(6))
        credits = rnd.choice([None, Decimal("1.5"), Decimal("2"), Decimal("0")])
        name = rnd.choice([None, "WH", "wh", " WH", "Wärme_WH"])
        inserted = start + dt.timedelta(hours=rnd.randrange(3))
        rows.append(("A", rnd.choice(["WAREHOUSE", "PIPE"]), start, start + dt.timedelta(hours=1), rnd.randrange(3),
                     name, credits, None, credits, inserted))
    rows += rows[:40]  # identical re-deliveries
    return rows


def _brute_force(rows):
    def order(r):
        key = []
        for v in (r[9], r[8], r[6], r[7], r[3], r[5]):
            key.append((v is not None, v.encode("utf-8") if isinstance(v, str) else v))
        return key

    best = {}
    for r in rows:
        k = (r[0], r[1], r[4], r[2])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def test_merge_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, METERING_HISTORY)
    got = sorted((tuple(r) for r in merge_metering(df).select(*METERING_COLUMNS).collect()), key=repr)
    assert got == _brute_force(rows)


def test_merge_is_idempotent(spark):
    df = spark.createDataFrame(_rows(), METERING_HISTORY)
    once = merge_metering(df)
    twice = merge_metering(once, force=True)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_round_div_is_exact(spark):
    rnd = random.Random(3)
    cases = [(Decimal("2.5"), Decimal("1")), (Decimal("-2.5"), Decimal("1")), (Decimal("1"), Decimal("3")),
             (Decimal("46.5"), Decimal("0")), (Decimal("-0.005"), Decimal("1")), (Decimal("1e18"), Decimal("7"))]
    cases += [(Decimal(rnd.randrange(-10**12, 10**12)) / 10**6, Decimal(rnd.randrange(1, 10**6)) / 10**3)
              for _ in range(200)]
    df = spark.createDataFrame(cases, "n decimal(38,6), d decimal(38,6)")
    got = df.select("n", "d", round_div(F.col("n"), F.col("d"), 2).alias("q")).collect()
    for r in got:
        if r.d == 0:
            assert r.q is None
        else:
            assert r.q == (r.n / r.d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.n, r.d, r.q)


def test_merged_table_is_not_merged_again(spark, tmp_path):
    from costlens.operators.merge import is_merged

    df = spark.createDataFrame(_rows(), METERING_HISTORY)
    merged = merge_metering(df)
    path = str(tmp_path / "merged")
    merged.write.parquet(path)
    stored = spark.read.parquet(path)
    assert is_merged(stored)
    again = merge_metering(stored.where("start_time >= '2024-03-01'"))
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    assert not is_merged(df)


def test_winning_credits_match_full_merge(spark):
    from costlens.operators.merge import MERGE_KEY, winning_credits

    df = spark.createDataFrame(_rows(), METERING_HISTORY)
    full = merge_metering(df).select(*MERGE_KEY, "credits_used")
    fast = winning_credits(df)
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, fast.collect()), key=repr)
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_storage_of_very_large_accounts(spark):
    import datetime as dt
    from decimal import Decimal

    from costlens.operators.as_written import storage_trend_as_written
    from costlens.operators.storage import storage_trend
    from costlens.sources import tables

    def table(rows):
        data = [("A", day, n, f"DB{n}", None, Decimal(size), None) for day, n, size in rows]
        return spark.createDataFrame(data, tables.STORAGE_USAGE_DAILY)

    grown = table([(dt.date(2024, 2, 10), 1, 1000), *((dt.date(2024, 3, d), 1, 20 * 10**15) for d in range(1, 11))])
    row = storage_trend(grown, "2024-03-10 12:00:00").first()
    assert row["mtd"] == Decimal("186264514.923") and row["change_pct"] == Decimal("61999999999999900.0")
    many = table([(dt.date(2024, 3, d), n, 5 * 10**11) for d in range(1, 32, 3) for n in range(2000)])
    assert storage_trend_as_written(many, "2024-03-31 12:00:00").first()["mtd"] == Decimal("10244548.321")
