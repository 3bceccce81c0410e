"""A small hand-worked account: one organization, one account ``A1``, as of 2024-03-10 12:00.

Resources: ``WH_A`` runs every month, ``WH_OLD`` only in January, ``WH_MID``
only in February and ``WH_NEW`` starts on the 10th of March.  Storage is 10,
10, 12 and 14 GiB on four days; billing has rows on the window boundaries.
"""

import datetime as dt
from decimal import Decimal

from costlens.sources.tables import (
    ACCOUNTS,
    CURRENCY_USAGE_DAILY,
    METERING_HISTORY,
    STORAGE_USAGE_DAILY,
)

AS_OF = "2024-03-10 12:00:00"
GIB = 1073741824

METERING = [
    # name, start, compute, cloud services, total
    ("WH_A", "2024-01-15 08:00:00", 9, 1, 10),
    ("WH_OLD", "2024-01-20 08:00:00", 4, 1, 5),
    ("WH_MID", "2024-02-05 08:00:00", 9, 1, 10),
    ("WH_A", "2024-02-10 08:00:00", 18, 2, 20),
    ("WH_A", "2024-02-20 08:00:00", 18, 2, 20),
    ("WH_A", "2024-03-01 08:00:00", 3, 1, 4),
    ("WH_A", "2024-03-01 09:00:00", 2, 0, 2),
    ("WH_A", "2024-03-09 08:00:00", 5, 1, 6),
    ("WH_NEW", "2024-03-10 08:00:00", 3, 0, 3),
]

STORAGE = [("2024-02-01", 10), ("2024-02-02", 10), ("2024-03-01", 12), ("2024-03-09", 14)]

BILLING = [
    ("2024-01-10", "Enterprise", 7),
    ("2024-01-20", "Enterprise", 30),
    ("2024-02-09", "Standard", 20),
    ("2024-02-10", "Standard", 40),
    ("2024-02-25", "Standard", 50),
    ("2024-03-01", "Standard", 12),
    ("2024-03-10", "Standard", 18),
]

ENTITY = {"WH_A": 1, "WH_OLD": 2, "WH_MID": 3, "WH_NEW": 4}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def metering_rows(account="A1", rows=METERING):
    out = []
    for name, start, compute, cloud, total in rows:
        t = ts(start)
        out.append((account, "WAREHOUSE", t, t + dt.timedelta(hours=1), ENTITY.get(name, 99), name,
                    Decimal(compute), Decimal(cloud), Decimal(total), t + dt.timedelta(hours=2)))
    return out


def tables(spark, account="A1"):
    metering = spark.createDataFrame(metering_rows(account), METERING_HISTORY)
    storage = spark.createDataFrame(
        [(account, dt.date.fromisoformat(d), 7, "DB", None, Decimal(g * GIB), None) for d, g in STORAGE],
        STORAGE_USAGE_DAILY,
    )
    billing = spark.createDataFrame(
        [(account, "ORG", 1, "main", "AWS_US_EAST_1", level, dt.date.fromisoformat(d), "compute", "USD",
          Decimal(amount), Decimal(amount), "capacity") for d, level, amount in BILLING],
        CURRENCY_USAGE_DAILY,
    )
    accounts = spark.createDataFrame(
        [(account, "main", "ORG", "AWS_US_EAST_1", "STANDARD", ts("2020-01-01 00:00:00"), None, None)], ACCOUNTS
    )
    return accounts, metering, storage, billing
