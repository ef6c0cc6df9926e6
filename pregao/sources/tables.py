"""Input tables of a folder laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.layout import QUOTE_COLUMNS, QUOTES_SCHEMA

QUOTE_LINES_SCHEMA = "source_file string, line_no bigint, record binary"
ARCHIVES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, name))


def read_quotes_input(spark: SparkSession, folder: str) -> DataFrame:
    """The ``quotes`` table of a folder with its 26 columns in layout order and types."""
    df = read_input(spark, folder, "quotes")
    return df.select(*[df[c].cast(QUOTES_SCHEMA[c].dataType).alias(c) for c in QUOTE_COLUMNS])


def read_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily file lines ``(source_file, line_no, record)``."""
    return read_input(spark, folder, "quote_lines").select("source_file", "line_no", "record")


def read_text_listing(spark: SparkSession, folder: str) -> DataFrame:
    """A binary file listing ``(path, modificationTime, content)`` of plain text files."""
    files = read_input(spark, folder, "quote_files").where(F.lower("path").endswith(".txt"))
    return files.select("path", "modificationTime", "content")


def read_archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """A binary file listing ``(path, modificationTime, length, content)`` of archives."""
    return read_input(spark, folder, "quote_archives").select("path", "modificationTime", "length", "content")
