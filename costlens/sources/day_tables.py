"""Tables kept by day, whose readers switch from one version to the next at once.

A write puts its rows into a new folder, one sub-folder per day, and then stores a
list that names, for every day of the table, the folders with its current rows.
Only that list makes the write count.  Readers take the newest complete list, so
they see the table as it was before a merge or after it, never a mix, and a job
that dies leaves nothing visible behind.  Days that a write does not name are
neither read nor rewritten.

Data that belongs to a write, such as the files it loaded, is stored beside the
rows and counts with them.  A table has one writer at a time.  Folders that no day
refers to any more are kept for readers that still use them; see
:func:`superseded_folders`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as S

from costlens.sources.storage_paths import latest_version, sub_folders

DAY = "usage_date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"    # where Spark stores rows without a day
ENTRIES = "day string, load string, days int, source string"


def _entries(spark: SparkSession, table: str) -> list:
    """The newest list: one entry per load, with an empty day, and one per day and load."""
    newest = latest_version(spark, f"{table}/versions", "version=")
    return spark.read.schema(ENTRIES).parquet(newest).collect() if newest else []


def _name(day: dt.date | None) -> str:
    return NO_DAY if day is None else str(day)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DAY, (F.col(DAY) if DAY in rows.columns else F.lit(None)).cast("date"))


def exists(spark: SparkSession, table: str) -> bool:
    """Whether anything was ever written to the table."""
    return latest_version(spark, f"{table}/versions", "version=") is not None


def read_days(spark: SparkSession, table: str, schema: S.StructType | str,
              days: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The current rows of the table, or of some ``days`` only, with the day as ``usage_date``.

    The days are a filter on the partition column, and folders of other days are not even listed.  ``schema`` is
    that of a table without rows.
    """
    wanted = None if days is None else {_name(d) for d in days}
    by_load: dict[tuple[str, int], list[str]] = {}
    for entry in _entries(spark, table):
        if entry["day"] and (wanted is None or entry["day"] in wanted):
            by_load.setdefault((entry["load"], entry["days"]), []).append(entry["day"])
    paths = []
    for (load, written), current in by_load.items():
        folder = f"{table}/data/load={load}"
        paths += [folder] if len(current) == written else [f"{folder}/{DAY}={day}" for day in current]
    if not paths:
        return _with_day(spark.createDataFrame([], schema))
    rows = spark.read.option("basePath", f"{table}/data").parquet(*paths).drop("load")
    rows = _with_day(rows)
    if wanted is None:
        return rows
    dated = [dt.date.fromisoformat(d) for d in sorted(wanted - {NO_DAY})]
    return rows.where(F.col(DAY).isin(dated) | F.col(DAY).isNull() if NO_DAY in wanted else F.col(DAY).isin(dated))


def write_days(rows: DataFrame, table: str, replace: Iterable[dt.date | None] = (), sources: dict[str, str] | None = None,
               placed: bool = False, **beside: DataFrame | Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to the table, after dropping what it holds for the days to ``replace``.

    ``rows`` has a column ``usage_date`` and may read the table itself.
    ``sources`` notes, per day, which data a derived table was made from (see
    :func:`stale_days`).  Each table in ``beside`` is stored under its name; a function
    makes it from the rows just written.  With ``placed`` the rows already lie together
    by day and are written as they lie, without another shuffle.
    """
    spark = rows.sparkSession
    entries = _entries(spark, table)
    # Lists that a dead job left incomplete keep their number.
    number = 1 + max([-1, *(int(name.split("=")[1]) for name in sub_folders(spark, f"{table}/versions"))])
    load = f"v{number}-{uuid.uuid4().hex[:12]}"
    folder = f"{table}/data/load={load}"
    # One day's rows meet in few files, and adaptive execution splits a day that is too large for one task.
    (rows if placed else rows.hint("rebalance", DAY)).write.partitionBy(DAY).parquet(folder)
    for name, extra in beside.items():
        if callable(extra):
            extra = extra(_with_day(spark.read.schema(rows.schema).parquet(folder)))
        extra.write.parquet(f"{table}/{name}/load={load}")
    written = [name.split("=", 1)[1] for name in sub_folders(spark, folder) if name.startswith(f"{DAY}=")]
    dropped = {_name(d) for d in replace}
    kept = [tuple(e) for e in entries if e["day"] not in dropped]
    new = [("", load, 0, None)] + [(day, load, len(written), (sources or {}).get(day)) for day in written]
    spark.createDataFrame(kept + new, ENTRIES).coalesce(1).write.parquet(f"{table}/versions/version={number}")


def read_beside(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """What was stored beside the rows under ``name``, with the number of the write as ``load_number``."""
    loads = [e["load"] for e in _entries(spark, table) if not e["day"]]
    stored = set(sub_folders(spark, f"{table}/{name}"))
    paths = [f"{table}/{name}/load={load}" for load in loads if f"load={load}" in stored]
    if not paths:
        return spark.createDataFrame([], f"{schema}, load_number int")
    rows = spark.read.schema(f"{schema}, load string").option("basePath", f"{table}/{name}").parquet(*paths)
    return rows.withColumn("load_number", F.regexp_extract("load", r"^v(\d+)-", 1).cast("int")).drop("load")


def day_sources(spark: SparkSession, table: str) -> dict[str, str]:
    """For each day of a table the loads that hold its rows; it changes whenever the day's rows do."""
    found: dict[str, list[str]] = {}
    for entry in _entries(spark, table):
        if entry["day"]:
            found.setdefault(entry["day"], []).append(entry["load"])
    return {day: ",".join(sorted(loads)) for day, loads in found.items()}


def stale_days(spark: SparkSession, derived: str, sources: dict[str, str]) -> list[dt.date | None]:
    """The days of a derived table that were made from other data than ``sources`` names now, or not made yet."""
    made = {e["day"]: e["source"] for e in _entries(spark, derived) if e["day"]}
    changed = {day for day in made.keys() | sources.keys() if made.get(day) != sources.get(day)}
    return [None if day == NO_DAY else dt.date.fromisoformat(day) for day in sorted(changed)]


def refresh_derived(spark: SparkSession, source: str, derived: str, schema: S.StructType | str,
                    compute: Callable[[DataFrame], DataFrame]) -> list[dt.date | None]:
    """Bring a derived table up to date with ``source``; returns the days that changed.

    Only days whose source rows changed since they were last computed are read and
    written, also when an earlier run died between the two tables.  ``compute``
    takes the source rows of whole days, which have ``schema``, and keeps ``usage_date``.
    """
    sources = day_sources(spark, source)
    stale = stale_days(spark, derived, sources)
    if stale:
        write_days(compute(read_days(spark, source, schema, stale)), derived, stale, sources)
    return stale


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders whose rows the current version does not use, for clearing once no reader needs them."""
    used = {e["load"] for e in _entries(spark, table) if e["day"]}
    return [f"{table}/data/{name}" for name in sub_folders(spark, f"{table}/data") if name.removeprefix("load=") not in used]
