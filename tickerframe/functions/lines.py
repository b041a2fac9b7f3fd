"""Column expressions that classify and parse raw quote-file lines.

A quote file is comma separated text: ``Date,Open,High,Low,Close,Volume,Adj Close``
as landed by a fetch, plus an eighth field, the close-to-close change, once an
ingest has stored it. Everything here is a plain Spark ``Column`` so parsing
stays inside whole-stage codegen; nothing runs in Python per row.

A line is *valid* when, after removing one trailing CR, it does not start with
``Date`` and splits on commas into exactly 7 or 8 fields: a real ``yyyy-MM-dd``
calendar date, then plain decimals (optional minus, digits, optional point and
digits; no spaces, quotes or exponents).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_PREFIX = "Date"

# Field grammar of a valid quote line. ``\z`` anchors at the very end of the
# text, so a stray CR left inside a value never passes as a line end. The
# quantifiers are possessive (``++``, ``?+``): a field never needs to give back
# characters, so the matcher never backtracks.
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"
DATE_FIELD_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
VALID_LINE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:," + NUMBER_PATTERN + r"){6,7}+\z"
BLANK_RE = r"^[ \t\n\x0B\f\r]*\z"

# Reasons a non-header line fails, in the order they are tested.
REASON_BLANK = "blank"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"

PRICE_TYPE = "decimal(18,4)"

# Output header of a stored (8-field) quote file.
STORED_HEADER = "Date,Open,High,Low,Close,Volume,Adj Close,0"


def strip_cr(value: Column) -> Column:
    """The line text: ``value`` less one trailing CR."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def ticker_of(file_path: Column) -> Column:
    """The ticker a quote file holds: the text after the last ``/``, case and all."""
    return F.substring_index(file_path, "/", -1)


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def fields(line: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(line, ",", -1)


def _calendar_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text already known to be digits in that shape, as a date; null if not a real day.

    Checked with integer arithmetic (month 1-12, day within the month's length)
    rather than a date formatter, which keeps the hot parsing path cheap.
    """
    y, m, d = (F.substring(text, *part).try_cast("int") for part in ((1, 4), (6, 2), (9, 2)))
    # Arguments out of range become null before a date is made of them, so that no evaluation order can fail.
    month = F.when((y >= 1) & m.between(1, 12), m)
    last = F.dayofmonth(F.last_day(F.make_date(y, month, F.lit(1))))
    return F.make_date(y, month, F.when(d.between(1, last), d))


def field_date(line: Column) -> Column:
    """Field 1 as a date, null unless it is a real ``yyyy-MM-dd`` calendar date."""
    first = F.substring_index(line, ",", 1)
    return F.when(first.rlike(DATE_FIELD_RE), _calendar_date(first))


def is_valid(line: Column) -> Column:
    """True for a parseable quote line (a header never is)."""
    return line.rlike(VALID_LINE_RE) & _calendar_date(F.substring(line, 1, 10)).isNotNull()


def bad_reason(line: Column) -> Column:
    """Why a line fails, or null for a header or a valid line.

    The first failing test wins: blank, then field count, then date, then numbers. Most lines are
    valid, so that is asked first.
    """
    n = F.size(fields(line))
    return (
        F.when(is_header(line) | is_valid(line), F.lit(None).cast("string"))
        .when(line.rlike(BLANK_RE), REASON_BLANK)
        .when(~n.isin(7, 8), REASON_FIELD_COUNT)
        .when(field_date(line).isNull(), REASON_BAD_DATE)
        .when(~line.rlike(VALID_LINE_RE), REASON_BAD_NUMBER)
    )


def parsed_columns(line: Column) -> list[Column]:
    """Typed quote columns of a valid line, in stored-file order.

    The line is split once; a missing eighth field gives a null change.
    """
    parts = fields(line)

    def price(i: int) -> Column:
        return F.get(parts, i).try_cast(PRICE_TYPE)

    return [
        _calendar_date(F.substring(line, 1, 10)).alias("date"),
        price(1).alias("open"),
        price(2).alias("high"),
        price(3).alias("low"),
        price(4).alias("close"),
        F.get(parts, 5).try_cast("double").alias("volume"),
        price(6).alias("adj_close"),
        price(7).alias("change"),
    ]


def parsed_row(line: Column, *extra: Column) -> Column:
    """All typed columns of a valid line as one generated row (use with ``F.inline``).

    Emitting the parsed fields from a generator makes each of them a plain
    column downstream: a later filter on prices or dates is evaluated on the
    parsed values instead of being pushed below the parse and re-deriving
    every field from the text once per reference.
    """
    return F.array(F.struct(*extra, *parsed_columns(line)))


def first_seven_fields(line: Column) -> Column:
    """The landed part of a quote line: its first seven fields as written."""
    return F.substring_index(line, ",", 7)


def plain_decimal_text(value: Column) -> Column:
    """A decimal as plain text: no exponent, no trailing fractional zeros, no bare point."""
    text = value.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)
