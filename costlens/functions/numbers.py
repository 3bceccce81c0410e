"""Exact decimal arithmetic for report figures.

Credits and money are decimals.  Sums are exact; a figure is divided once,
at the end, and rounded half away from zero.  Spark's decimal division keeps
only as many fraction digits as the result precision allows, so rounding its
quotient again could round twice.  :func:`round_div` avoids that with an
integer quotient, which stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREDIT_TYPE = "decimal(38,6)"
GIB_BYTES = 1073741824


def as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def dec(value, precision: int = 38, scale: int = 6) -> Column:
    return as_col(value).cast(f"decimal({precision},{scale})")


def round_half_away(value, places: int) -> Column:
    """Round a decimal half away from zero and type it ``decimal(38, places)``."""
    return F.round(as_col(value), places).cast(f"decimal(38,{places})")


def round_div(num, den, places: int, scale: int = 8) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0 or NULL.

    Exact: the integer part comes from an integral division, the remainder from
    the decimal ``%`` (exact in Spark), and the rounded fraction from a second
    integral division of ``2 * rem * 10^places + |den|`` by ``2 * |den|``.
    Inputs are pinned to 29 digits, ``scale`` of them fractions, so such operands
    keep every digit in each step.  Byte counts are whole numbers and large: they
    take ``scale=0``.
    """
    num = as_col(num).cast(f"decimal(29,{scale})")
    den = as_col(den).cast(f"decimal(29,{scale})")
    an, ad = F.abs(num), F.abs(den)
    whole = F.call_function("div", an, ad)
    rem = an % ad
    factor = F.lit(2 * 10 ** places).cast("decimal(7,0)")
    frac = F.call_function("div", rem * factor + ad, ad * F.lit(2).cast("decimal(1,0)"))
    scaled = whole.cast("decimal(19,0)") * F.lit(10 ** places).cast("decimal(7,0)") + frac.cast("decimal(19,0)")
    magnitude = scaled / F.lit(10 ** places)
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(
        signed.cast(f"decimal(38,{places})")
    )


def small_int(value: int) -> Column:
    """A day count or other small integer as a narrow decimal, to keep products exact."""
    return F.lit(value).cast("decimal(4,0)")


def percent_change(delta_num, base, places: int = 1, scale: int = 8) -> Column:
    """``delta_num / base * 100`` rounded to ``places``; NULL when the base is 0."""
    return round_div(as_col(delta_num) * F.lit(100).cast("decimal(3,0)"), base, places, scale)


def safe_ratio(num, den) -> Column:
    """A double ratio, NULL when the denominator is 0 or NULL."""
    num, den = as_col(num), as_col(den)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def zero_if_null(value) -> Column:
    return F.coalesce(as_col(value), F.lit(0))


def month_key(ts_or_date) -> Column:
    """``year * 100 + month``: equal month numbers of different years stay apart."""
    c = as_col(ts_or_date)
    return (F.year(c) * 100 + F.month(c)).cast("int")
