"""Ingestion: raw daily quote files (plain or zipped) to the stored quotes table.

Plain files arrive as lines ``(source_file, line_no, record)``; zipped ones as
a binary file listing. Both go through the same decoding (header and trailer
dropped by position, Latin-1 fixed-width fields typed in one projection), and
every stored row keeps the name of the file it came from, so per-file row
counts are a one-column aggregate over the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.parsing import line_text
from pregao.layout import LINEAGE_COLUMN, QUOTE_COLUMNS
from pregao.operators.decode import LINE_COUNT, conform_schema, parse_lines, quotes_from_lines, text_lines
from pregao.session import materialize
from pregao.sources.archives import chosen_members, damaged_members, list_members, member_lines, with_file_names

REPORT_SCHEMA = "source string, rows bigint, error string"


def text_quote_rows(quote_lines: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Typed quote rows of plain daily files."""
    return quotes_from_lines(quote_lines, with_lineage=with_lineage)


def zip_lines(listing: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Decoded lines of the member chosen for each file name.

    Columns: ``source_file, line_no, line_count, value``.
    """
    members = list_members(listing) if members is None else members
    raw = member_lines(listing, chosen_members(members).select("archive", "member"))
    return with_file_names(raw).select("source_file", "line_no", LINE_COUNT, line_text(F.col("record")).alias("value"))


def zip_quote_rows(listing: DataFrame, members: DataFrame | None = None, with_lineage: bool = False) -> DataFrame:
    """Typed quote rows read straight from zip archives."""
    rows = parse_lines(zip_lines(listing, members), keep=("source_file",))
    if with_lineage:
        return rows.select(*QUOTE_COLUMNS, F.col("source_file").alias(LINEAGE_COLUMN))
    return conform_schema(rows)


def all_quote_rows(quote_lines: DataFrame, listing: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Rows of plain files and of archives together, matched by column name; overlaps kept."""
    return text_quote_rows(quote_lines, with_lineage).unionByName(zip_quote_rows(listing, with_lineage=with_lineage))


def _counts(rows_with_lineage: DataFrame) -> DataFrame:
    return rows_with_lineage.groupBy(LINEAGE_COLUMN).agg(F.count(F.lit(1)).alias("_rows"))


def archive_report(listing: DataFrame, members: DataFrame, rows_with_lineage: DataFrame) -> DataFrame:
    """Per source: rows parsed and an error, for archives and their member files.

    An unreadable archive is reported under its path; every other source is a
    member file name (the chosen member for that name). ``rows`` is 0 for
    failures and for files of two lines or fewer. Only members that gave no row
    are unzipped again, to tell why.
    """
    bad = members.where(F.col("member").isNull()).select(
        F.col("archive").alias("source"), F.lit(0).cast("bigint").alias("rows"), "error"
    )
    counted = materialize(chosen_members(members).join(_counts(rows_with_lineage), LINEAGE_COLUMN, "left"))
    damaged = damaged_members(listing, counted.where("_rows is null").select("archive", "member"))
    files = counted.join(damaged, ["archive", "member"], "left").select(
        F.col(LINEAGE_COLUMN).alias("source"), F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), "error"
    )
    return files.unionByName(bad)


def text_report(quote_lines: DataFrame, rows_with_lineage: DataFrame) -> DataFrame:
    """Per plain file: rows parsed (0 for files of two lines or fewer); no errors arise."""
    files = text_lines(quote_lines).select("source_file").distinct()
    return files.join(_counts(rows_with_lineage), LINEAGE_COLUMN, "left").select(
        F.col(LINEAGE_COLUMN).alias("source"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(None).cast("string").alias("error"),
    )


def text_files_report(listing: DataFrame, rows_with_lineage: DataFrame) -> DataFrame:
    """Per listed text file, also an empty one: rows parsed; its bytes are always readable."""
    counted = listing.select("path").join(_counts(rows_with_lineage).withColumnRenamed(LINEAGE_COLUMN, "path"), "path", "left")
    return counted.select(F.col("path").alias("source"), F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), F.lit(None).cast("string").alias("error"))


def ingest_report(listing: DataFrame) -> DataFrame:
    """Report of an archive ingestion without writing anything."""
    members = materialize(list_members(listing))
    return archive_report(listing, members, zip_quote_rows(listing, members, with_lineage=True))
