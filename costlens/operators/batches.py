"""Notification request batches: de-duplication, decoding, validation, rendering.

A request body is JSON ``{"data": [[index, label, forecast, change], ...]}``.
Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so
validation and decoding are column expressions over that value; no Python
runs per row.  A batch renders only when every row is 4 items wide with a
string label and a string change; one bad row fails the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.text import ljust, python_float_text, strip_space
from costlens.operators.digest import DIVIDER, FOOTER, FORECAST_WIDTH, HEADER, LABEL_WIDTH, payload

OK, FAILED = 200, 400


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest delivery.

    Ties on ``received_at`` go to the smallest body, then the smallest
    account_id, NULL lowest; struct ``min`` compares exactly so.  The body is
    kept as delivered.
    """
    first = F.min(F.struct("received_at", "body", "account_id")).alias("f")
    return requests.groupBy("request_id").agg(first).select(
        "request_id",
        F.col("f.account_id").alias("account_id"),
        F.col("f.received_at").alias("received_at"),
        F.col("f.body").alias("body"),
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _item(element: Column, index: int) -> Column:
    return F.try_variant_get(element, f"$[{index}]", "variant")


def parsed_body(body: Column) -> Column:
    """The body as VARIANT, NULL when it is not one complete JSON document.

    The parser ignores text after a complete document.  Such text cannot go
    unnoticed both inside an array and inside an object, so the body is parsed
    as the only member of each.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    one = F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1
    return F.when(one, F.try_variant_get(member, "$.body", "variant"))


def data_value(v: Column) -> Column:
    """The ``data`` member (SQL NULL when absent; a JSON null stays a VARIANT null)."""
    return F.when(_kind(v).startswith("OBJECT"), F.try_variant_get(v, "$.data", "variant"))


def data_rows(v: Column) -> Column:
    """``data`` as an array of VARIANT rows, NULL unless it is a JSON array."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def _whole_decimal(item: Column) -> Column:
    """True for numbers such as ``74.0``, which VARIANT keeps as a decimal without fraction digits.

    Integers are stored as such unless they pass 64 bits.
    """
    kind = _kind(item)
    return kind.startswith("DECIMAL") & kind.endswith(",0)") & (
        F.abs(F.try_variant_get(item, "$", "decimal(38,0)")) < F.lit(str(2**63)).cast("decimal(38,0)"))


def _is_string(item: Column) -> Column:
    return F.coalesce(_kind(item) == "STRING", F.lit(False))


def row_failure(element: Column) -> Column:
    """The first failure of one batch row, or NULL when it renders."""
    wide4 = F.coalesce(
        _kind(element).startswith("ARRAY") & (F.size(F.try_variant_get(element, "$", "array<variant>")) == 4),
        F.lit(False),
    )
    return (
        F.when(~wide4, F.lit("bad_width"))
        .when(~_is_string(_item(element, 1)), F.lit("label_not_string"))
        .when(~_is_string(_item(element, 3)), F.lit("change_not_string"))
    )


def failure_reason(body: Column, v: Column | None = None) -> Column:
    """``null_body``, ``bad_json``, ``no_data``, ``data_not_array`` or the first bad row's reason.

    ``v`` is the already parsed body, when the caller has it as a column.
    """
    v = parsed_body(body) if v is None else v
    data = data_value(v)
    rows = data_rows(v)
    first_row_failure = F.try_element_at(F.filter(F.transform(rows, row_failure), lambda r: r.isNotNull()), F.lit(1))
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(data.isNull(), F.lit("no_data"))
        .when(rows.isNull(), F.lit("data_not_array"))
        .otherwise(first_row_failure)
    )


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Parse each body once into a ``v`` column that later expressions share.

    Of repeated keys the last one counts, which Spark's parser allows only by a
    session setting; it is switched on here.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.withColumn("v", parsed_body(F.col("body")))


def batch_status(requests: DataFrame) -> DataFrame:
    """Per request: 200 when the batch renders, else 400 with the first reason found."""
    staged = with_parsed_body(requests).select("request_id", failure_reason(F.col("body"), F.col("v")).alias("reason"))
    return staged.select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(FAILED)).cast("int").alias("status"),
        "reason",
    )


def item_text(item: Column) -> Column:
    """A JSON string gives its value; any other non-null value gives its JSON text."""
    kind = _kind(item)
    return (
        F.when(item.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.variant_get(item, "$", "string"))
        .when(_whole_decimal(item), F.concat(F.to_json(item), F.lit(".0")))
        .otherwise(F.to_json(item))
    )


def decode_batches(requests: DataFrame) -> DataFrame:
    """One row per array element of ``data``: position, label, forecast and change text.

    Elements that are not arrays are skipped; unparseable bodies and empty
    batches give no rows.  The explode stays within the request's own row.
    """
    parsed = with_parsed_body(requests)
    exploded = parsed.select("request_id", F.posexplode(data_rows(F.col("v"))).alias("position", "element"))
    element = F.col("element")
    return exploded.where(_kind(element).startswith("ARRAY")).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        item_text(_item(element, 1)).alias("label"),
        item_text(_item(element, 2)).alias("forecast"),
        item_text(_item(element, 3)).alias("change"),
    )


# Patterns of JSON text: a string, and a number as Python reads it, which includes three that are not finite.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|Infinity)|NaN)"
_BEFORE_NUMBER = r"\G((?:[^\"0-9NI\-]++|" + _STRING.replace("(", "(?:", 1) + ")*+)"
_TOKEN = _STRING.replace("(", "(?:", 1) + r"|[\[\]{}:,]|true|false|null"


def marked_body(body: Column) -> Column:
    """The body with every number turned into a string, ``"n74.40"``, that keeps its source text; strings begin with ``s``."""
    return F.regexp_replace(F.regexp_replace(body, _STRING, '"s$1"'), _BEFORE_NUMBER + _NUMBER, '$1"n$2"')


def _printed_number(source: Column) -> Column:
    """A number as Python prints it: integers with all digits, others in their shortest form."""
    value = source.try_cast("double")
    sign = F.when(source.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(source == "NaN", F.lit("nan"))
        .when(source.rlike("^-?[0-9]+$"), F.when(source == "-0", F.lit("0")).otherwise(source))
        .when(F.abs(value) == float("inf"), F.concat(sign, F.lit("inf")))
        .when(value == 0, F.concat(sign, F.lit("0.0")))
        .otherwise(python_float_text(value))
    )


def _quoted(text: Column) -> Column:
    """A string as it prints inside a list: in quotes, with control characters and backslashes escaped."""
    for code in [0x5C, *range(0x20), 0x7F]:
        plain = {0x5C: "\\\\", 0x0A: "\\n", 0x0D: "\\r", 0x09: "\\t"}.get(code, f"\\x{code:02x}")
        text = F.replace(text, F.lit(chr(code)), F.lit(plain))
    return F.when(text.contains("'") & ~text.contains('"'), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'")))


def _printed_token(token: Column) -> Column:
    inner = F.try_variant_get(F.try_parse_json(token), "$", "string")
    return (
        F.when(token.startswith('"n'), _printed_number(F.substring(inner, 2, 2**31 - 1)))
        .when(token.startswith('"'), _quoted(F.substring(inner, 2, 2**31 - 1)))
        .when(token.isin(":", ","), F.concat(token, F.lit(" ")))
        .when(token == "null", F.lit("None"))
        .otherwise(F.when(token.isin("true", "false"), F.initcap(token)).otherwise(token))
    )


def printed_value(item: Column, source: Column) -> Column:
    """The text a Python f-string gives for a decoded value of a marked body.

    ``source`` is the value's marked JSON text, which lists and objects are printed from, in their own order.
    """
    kind, text = _kind(item), F.try_variant_get(item, "$", "string")
    rest = F.substring(text, 2, 2**31 - 1)
    return (
        F.when(item.isNull() | (kind == "VOID"), F.lit("None"))
        .when(kind == "STRING", F.when(text.startswith("n"), _printed_number(rest)).otherwise(rest))
        .when(kind == "BOOLEAN", F.initcap(text))
        .otherwise(F.array_join(F.transform(F.regexp_extract_all(source, F.lit(_TOKEN), F.lit(0)), _printed_token), ""))
    )


def _string_item(element: Column, index: int) -> Column:
    """A string of a marked row; NULL for any other value."""
    text = F.when(_is_string(_item(element, index)), F.try_variant_get(_item(element, index), "$", "string"))
    return F.when(text.startswith("s"), F.substring(text, 2, 2**31 - 1))


def _renders(element: Column) -> Column:
    wide = F.size(F.try_variant_get(element, "$", "array<variant>")) == 4
    return F.coalesce(_kind(element).startswith("ARRAY") & wide, F.lit(False)) & _string_item(element, 1).isNotNull() & (
        _string_item(element, 3).isNotNull())


def handler_line(element: Column, position: Column, marked: Column) -> Column:
    """One row as the legacy chat renderer prints it (forecast unstripped, change stripped)."""
    label = _string_item(element, 1)
    source = F.call_function("get_json_object", marked, F.concat(F.lit("$.sdata["), position.cast("string"), F.lit("][2]")))
    forecast = printed_value(_item(element, 2), source)
    shown = F.when(label.endswith("(GB)"), forecast).otherwise(F.concat(F.lit("$"), forecast))
    return F.concat_ws(" | ", ljust(label, LABEL_WIDTH), ljust(shown, FORECAST_WIDTH), strip_space(_string_item(element, 3)))


def handler_digest(rows: Column, marked: Column) -> Column:
    """Header and divider only when the batch has rows; the footer always."""
    lines = F.transform(rows, lambda element, position: handler_line(element, position, marked))
    with_header = F.concat(F.array(F.lit(HEADER), F.lit(DIVIDER)), lines)
    body = F.when(F.size(rows) > 0, with_header).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(body, F.array(F.lit(FOOTER))), "\n")


def _read_as_python(requests: DataFrame) -> DataFrame:
    """``request_id``, the marked ``body``, its ``rows`` and whether the batch renders, as ``ok``."""
    marked = requests.select("request_id", marked_body(F.col("body")).alias("body"))
    parsed = with_parsed_body(marked).select(
        "request_id", "body", F.try_variant_get("v", "$.sdata", "array<variant>").alias("rows"))
    return parsed.withColumn("ok", F.col("rows").isNotNull() & F.forall("rows", _renders))


def handler_status(requests: DataFrame) -> DataFrame:
    """The status that :func:`handle_report_batches` gives each request, without rendering it."""
    return _read_as_python(requests).select("request_id", F.when(F.col("ok"), OK).otherwise(FAILED).cast("int").alias("status"))


def handle_report_batches(requests: DataFrame) -> DataFrame:
    """Status, digest and both chat payloads per request, rendered within its own row.

    A batch is one row, however many report lines it carries, so rendering
    needs no shuffle and no gathering of rows.  Bodies are read and values printed
    as Python does: ``NaN``, ``Infinity`` and ``-Infinity`` are numbers, and numbers
    keep the digits that they came with.
    """
    ok = F.col("ok")
    staged = _read_as_python(requests).select(
        "request_id",
        F.when(ok, F.lit(OK)).otherwise(F.lit(FAILED)).cast("int").alias("status"),
        F.when(ok, handler_digest(F.col("rows"), F.col("body"))).alias("digest"),
    )
    return staged.select(
        "request_id",
        "status",
        "digest",
        F.when(F.col("digest").isNotNull(), payload(F.col("digest"), F.lit("slack"))).alias("slack_payload"),
        F.when(F.col("digest").isNotNull(), payload(F.col("digest"), F.lit("teams"))).alias("teams_payload"),
    )
