"""Column expressions that turn raw fixed-width text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. ANSI mode is on by default in Spark 4, where a plain cast or
``to_date`` raises on bad input; every conversion here uses a ``try_`` form or a
digit-pattern guard so that bad input becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregao.layout import MONEY_PRECISION

# Characters trimmed from both ends of a text field: the whitespace characters
# a Latin-1 line can hold (space, tab, line breaks, separators 0x1C-0x1F, next
# line 0x85 and no-break space 0xA0).
WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"

# Text values that mean "missing" in the raw files, besides the empty string.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Dates outside this span are treated as missing, so the "no expiry" value
# 99991231 reads as null.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


# Filler characters around numbers and dates in a fixed-width field.
FILLER = " \t"


def strip_filler(c: Column) -> Column:
    """Remove leading and trailing filler (spaces and tabs)."""
    return F.btrim(c, F.lit(FILLER))


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing whitespace; inner runs of spaces stay."""
    return F.btrim(c, F.lit(WHITESPACE))


def _digits_only(t: Column) -> Column:
    """True for a non-empty run of ASCII digits (no sign, point or exponent)."""
    return (F.length(t) > 0) & (F.length(F.translate(t, "0123456789", "")) == 0)


def clean_text(c: Column) -> Column:
    """Trimmed text, or null when blank or a missing-value marker."""
    t = strip_outer(c)
    return F.when(~t.isin(*MISSING_MARKERS), t)


def parse_date(c: Column) -> Column:
    """``yyyyMMdd`` text to a date; invalid or out-of-range dates are null.

    Outer filler is ignored. The range test compares the digit text itself,
    which orders like the date it spells.
    """
    t = strip_filler(c)
    lo, hi = EARLIEST_DATE.replace("-", ""), LATEST_DATE.replace("-", "")
    ok = (F.length(t) == 8) & _digits_only(t) & (t >= F.lit(lo)) & (t <= F.lit(hi))
    return F.when(ok, F.try_to_date(t, "yyyyMMdd"))


def parse_money(c: Column, precision: int) -> Column:
    """Digits with two implied decimals to an exact ``decimal(precision, 2)``.

    Outer filler (spaces, tabs) is ignored; anything but digits gives null.
    """
    t = strip_filler(c)
    units = t.try_cast(f"decimal({precision},0)")
    return F.when(_digits_only(t), (units * F.lit(0.01).cast("decimal(2,2)")).cast(f"decimal({precision},2)"))


def parse_integer(c: Column, spark_type: str) -> Column:
    """Digits to ``int`` or ``bigint``; blank, signed or non-digit text is null.

    Outer filler (spaces, tabs) is ignored.
    """
    t = strip_filler(c)
    return F.when(_digits_only(t), t.try_cast(spark_type))


def money_column(name: str, c: Column) -> Column:
    return parse_money(c, MONEY_PRECISION[name])


def latin1(record: Column) -> Column:
    """Decode raw bytes as Latin-1: every byte is one character, offsets never shift."""
    return F.decode(record, "ISO-8859-1")


def without_trailing(c: Column, ch: str) -> Column:
    """``c`` without one trailing ``ch`` (a single character)."""
    return F.when(c.endswith(ch), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_text(record: Column) -> Column:
    """A raw line's text: Latin-1 decoded, one trailing carriage return removed."""
    return without_trailing(latin1(record), "\r")


def file_name_of_member(member: Column) -> Column:
    """Name an archive member is ingested under.

    The last path segment, with ``.TXT`` appended unless it already ends in
    ``.txt`` in any case.
    """
    base = F.substring_index(member, "/", -1)
    return F.when(F.lower(base).endswith(".txt"), base).otherwise(F.concat(base, F.lit(".TXT")))


def is_blank(value: Column) -> Column:
    """True for an empty or all-whitespace line."""
    return F.length(strip_outer(value)) == 0
