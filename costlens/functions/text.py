"""Text rendering for report cells and chat lines, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.functions.numbers import as_col

# The characters Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_space(value) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only blanks)."""
    pattern = f"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+$"
    return F.regexp_replace(as_col(value), pattern, "")


def ljust(value, width: int) -> Column:
    """Pad on the right with spaces to ``width`` characters; longer text is never cut."""
    c = as_col(value)
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))))


def rjust(value, width: int) -> Column:
    """Pad on the left with spaces to ``width`` characters; longer text is never cut."""
    c = as_col(value)
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))), c)


def grouped_number(value, places: int) -> Column:
    """A comma every three integer digits, exactly ``places`` decimals, no padding.

    The value is rounded half away from zero first; ``format_number`` alone
    would round half to even.
    """
    c = as_col(value)
    return F.format_number(F.round(c, places), places)


def mask_number(value, int_digits: int, places: int, suffix: str = "") -> Column:
    """Fixed-width text in the style of a ``999,999.00`` number mask.

    The width is one sign slot, ``int_digits`` digit positions with their group
    commas, the decimal point, ``places`` decimals and the suffix.  The sign
    sits right before the first digit, a value below 1 keeps its ``0`` before
    the point, and a value too wide for the mask prints as ``#`` across the
    whole width.
    """
    c = as_col(value)
    commas = (int_digits - 1) // 3
    width = 1 + int_digits + commas + (1 + places if places else 0) + len(suffix)
    rounded = F.round(c, places)
    body = F.format_number(F.abs(rounded), places)
    signed = F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), body, F.lit(suffix))
    limit = F.lit(10).cast("decimal(38,0)") ** int_digits
    fits = F.abs(rounded) < limit
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        fits, F.lpad(signed, width, " ")
    ).otherwise(F.lit("#" * width))


def python_float_text(value) -> Column:
    """A double printed as Python's ``repr`` prints a float.

    Java-style text (``1.2345678E7``) is re-laid out: fixed notation for
    decimal exponents from -4 to 15 (``12345678.0``), otherwise Python's
    scientific form (``1e+16``, ``1.5e-05``).  Values Java already prints in
    fixed notation are printed the same by both.
    """
    text = as_col(value).cast("string")
    pattern = r"^(-?)([0-9.]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    mantissa = F.regexp_extract(text, pattern, 2)
    exp = F.regexp_extract(text, pattern, 3).cast("int")
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    width = F.greatest(F.length(digits), exp + 1)
    padded = F.rpad(digits, width, "0")
    whole = padded.substr(F.lit(1), exp + 1)
    rest = padded.substr(exp + 2, F.lit(1000))
    fixed_pos = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    fixed_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    fixed = F.when(exp >= 0, fixed_pos).otherwise(fixed_neg)
    lead = digits.substr(F.lit(1), F.lit(1))
    tail = digits.substr(F.lit(2), F.lit(1000))
    sci_mantissa = F.when(tail == "", lead).otherwise(F.concat(lead, F.lit("."), tail))
    sci_exp = F.concat(F.lit("e"), F.when(exp >= 0, F.lit("+")).otherwise(F.lit("-")),
                       F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exp).cast("string"))
    body = F.when((exp >= -4) & (exp < 16), fixed).otherwise(F.concat(sci_mantissa, sci_exp))
    return F.when(text.contains("E"), F.concat(sign, body)).otherwise(text)
