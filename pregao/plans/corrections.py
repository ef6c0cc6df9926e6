"""Corrected records of re-sent files, and the damage that parsing would hide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.parsing import strip_outer
from pregao.layout import QUOTE_COLUMNS, QUOTE_FIELDS
from pregao.operators.decode import conform_schema, data_records, parse_lines, raw_field, text_lines, typed_field
from pregao.sources.text_files import file_lines

#: What makes two records speak of the same security and day.
IDENTITY = ("DATA_PREGAO", "CODNEG", "CODBDI", "TPMERC", "PRAZOT")
RECORD_LENGTH = 245
NO_EXPIRY = "99991231"


def file_records(listing: DataFrame) -> DataFrame:
    """Typed records of listed text files with ``source_file`` (the path) and ``line_no``."""
    return parse_lines(text_lines(file_lines(listing, whole_path=True)), keep=("source_file", "line_no"))


def newest_records(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(newest, set_aside)``: one record for each identity, and those without date or ticker.

    ``listing`` holds ``path``, ``modificationTime`` and ``content``. The latest file wins, then
    the greatest path, then the last line.
    """
    times = listing.select(F.col("path").alias("source_file"), "modificationTime")
    records = file_records(listing).join(times, "source_file")
    usable = F.col("DATA_PREGAO").isNotNull() & F.col("CODNEG").isNotNull()
    last = F.max(F.struct("modificationTime", "source_file", "line_no", *QUOTE_COLUMNS)).alias("last")
    newest = records.where(usable).groupBy(*[F.col(c).alias(f"_{c}") for c in IDENTITY]).agg(last)
    return newest.select(*[F.col(f"last.{c}").alias(c) for c in QUOTE_COLUMNS]), records.where(~usable)


def corrected(quotes: DataFrame, newest: DataFrame) -> DataFrame:
    """``quotes`` with every row of an identity in ``newest`` replaced by its newest record."""
    keys = newest.select(*[F.col(c).alias(f"_{c}") for c in IDENTITY])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTITY])
    return conform_schema(quotes.join(keys, same, "left_anti")).unionByName(conform_schema(newest))


def unreadable_fields(quote_lines: DataFrame) -> DataFrame:
    """Fields with text that parsing reads as null, and records that were cut off.

    One row for each: ``source_file``, ``line_no``, ``field`` (``RECORD`` for a short record) and
    ``raw_text``.
    """
    found = []
    for f in QUOTE_FIELDS:
        if f.kind != "text":
            raw = raw_field(F.col("value"), f)
            text = strip_outer(raw)
            damaged = (text != "") & typed_field(raw, f).isNull()
            if f.name == "DATVEN":
                damaged &= text != NO_EXPIRY
            found.append(F.when(damaged, F.struct(F.lit(f.name).alias("field"), text.alias("raw_text"))))
    found.append(F.when(F.length("value") < RECORD_LENGTH, F.struct(F.lit("RECORD").alias("field"), F.col("value").alias("raw_text"))))
    records = data_records(text_lines(quote_lines))
    return records.select("source_file", "line_no", F.explode(F.array_compact(F.array(*found))).alias("x")).select("source_file", "line_no", "x.field", "x.raw_text")
