"""Fragments for the DuckDB cross-check SQL kept beside each operator module.

The cross-checks restate a query's result in plain SQL, in a different shape
from the Spark code.  DuckDB divides decimals as doubles, so exact rounded
quotients are computed with HUGEINT arithmetic here.
"""

from __future__ import annotations

from costlens.functions.dates import Period


def ts(instant) -> str:
    return f"TIMESTAMP '{instant.isoformat(sep=' ')}'"


def date(day) -> str:
    return f"DATE '{day.isoformat()}'"


def _unit(places: int) -> str:
    if places == 0:
        return "CAST(1 AS DECIMAL(1,0))"
    return f"CAST({10 ** -places:.{places}f} AS DECIMAL({places},{places}))"


def rdiv(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    n = f"CAST(CAST(({num}) AS DECIMAL(29,8)) * CAST(100000000 AS DECIMAL(9,0)) AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(29,8)) * CAST(100000000 AS DECIMAL(9,0)) AS HUGEINT)"
    q = f"((abs({n}) * {2 * 10 ** places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(36,0)) * {_unit(places)} AS DECIMAL(38,{places})) END)"
    )


def rnd(value: str, places: int) -> str:
    """Round half away from zero to ``places`` and type ``DECIMAL(38, places)``."""
    return f"CAST(round({value}, {places}) AS DECIMAL(38,{places}))"


def merged_metering(where: str = "TRUE") -> str:
    """A subquery of merged metering: the winning version per interval key."""
    return f"""(
  SELECT account_id, service_type, start_time, end_time, entity_id, name,
         credits_used_compute, credits_used_cloud_services, credits_used, inserted_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id, service_type, entity_id, start_time
      ORDER BY inserted_at DESC NULLS LAST, credits_used DESC NULLS LAST,
               credits_used_compute DESC NULLS LAST, credits_used_cloud_services DESC NULLS LAST,
               end_time DESC NULLS LAST, name DESC NULLS LAST) AS version_rank
    FROM metering_history
    WHERE {where}
  ) ranked
  WHERE version_rank = 1
)"""


def period(as_of) -> Period:
    return Period.of(as_of)
