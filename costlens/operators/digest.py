"""Chat digests: fixed-width lines, one text per account, and webhook payloads.

A digest is a small text table::

    Account             | Forecast*    | Change
    -------------------------------------------
    Total Usage         | $114.00      | 3.6%
    DATABASE_BYTES(GB)  | 80.600       | 303.0%
    * Forecast components may be ±15-25%

Everything is rendered with column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.text import ljust, strip_space

LABEL_WIDTH = 19
FORECAST_WIDTH = 12
# Fixed digest text: header captions, divider length and the accuracy footer.
HEADER = "Account".ljust(LABEL_WIDTH) + " | " + "Forecast*".ljust(FORECAST_WIDTH) + " | " + "Change"
DIVIDER = "-" * len(HEADER)
FOOTER = "* Forecast components may be ±15-25%"
CHANNELS = ("slack", "teams")
NOT_AVAILABLE = "n/a"


def digest_line(label: Column, forecast: Column, change: Column) -> Column:
    """``label | forecast | change`` with the label padded to 19 and the forecast to 12.

    The forecast is stripped and gets a ``$`` unless the label ends in ``(GB)``;
    NULLs print ``n/a``.  Padding never cuts longer text.
    """
    shown_label = F.coalesce(label, F.lit(NOT_AVAILABLE))
    is_storage = F.coalesce(label.endswith("(GB)"), F.lit(False))
    stripped = strip_space(forecast)
    money = F.when(forecast.isNull(), F.lit(NOT_AVAILABLE)).when(is_storage, stripped).otherwise(
        F.concat(F.lit("$"), stripped)
    )
    shown_change = F.coalesce(strip_space(change), F.lit(NOT_AVAILABLE))
    return F.concat_ws(" | ", ljust(shown_label, LABEL_WIDTH), ljust(money, FORECAST_WIDTH), shown_change)


def digest_lines(feed: DataFrame) -> DataFrame:
    """One rendered line per feed row, keeping ``account_id`` and ``position``."""
    return feed.select(
        "account_id",
        "position",
        digest_line(F.col("label"), F.col("forecast"), F.col("change")).alias("line"),
    )


def assemble(lines: Column) -> Column:
    """Header, divider, the given ordered lines and the footer, joined by newlines."""
    return F.array_join(
        F.concat(F.array(F.lit(HEADER), F.lit(DIVIDER)), lines, F.array(F.lit(FOOTER))), "\n"
    )


def digest(lines: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """One digest per account; with ``accounts``, an account without lines still gets one.

    Both report layouts give every active account at least its storage row, so
    digests built from a report need no account list.  The lines of one
    account are gathered with their positions and sorted inside the
    aggregate.  A group holds the rendered report rows of one account (its
    resources), which is what the single chat message carries anyway.
    """
    gathered = lines.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "line"))).alias("rows")
    )
    joined = gathered if accounts is None else accounts.select("account_id").join(gathered, "account_id", "left")
    ordered = F.coalesce(F.transform(F.col("rows"), lambda r: r["line"]), F.array().cast("array<string>"))
    return joined.select("account_id", assemble(ordered).alias("text"))


def fenced(text: Column, channel: Column) -> Column:
    """Wrap in a code fence; Teams needs a newline inside each fence."""
    return F.when(channel == "teams", F.concat(F.lit("```\n"), text, F.lit("\n```"))).otherwise(
        F.concat(F.lit("```"), text, F.lit("```"))
    )


def payload(text: Column, channel: Column) -> Column:
    """A JSON object with one ``text`` field."""
    return F.to_json(F.struct(fenced(text, channel).alias("text")))


def webhook_payloads(digests: DataFrame, key: str = "account_id",
                     channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The outbox: one JSON payload per digest and chat channel, from a single pass."""
    per_channel = digests.select(key, "text", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    return per_channel.select(key, "channel", payload(F.col("text"), F.col("channel")).alias("payload"))
