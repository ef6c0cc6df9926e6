"""Ready-to-run ingestion and build jobs over a folder of input tables.

The folder holds ``quote_lines.parquet`` (raw daily file lines),
``quote_archives.parquet`` (a binary listing of zip archives),
``load_ledger.parquet`` and ``quotes.parquet``. Jobs that write tables put them
in a new run folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless a dataset folder is given, and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.parsing import line_text
from pregao.layout import INTEGER_COLUMNS, MASTER_COLUMNS, MONEY_COLUMNS
from pregao.operators import decode
from pregao.operators.master import SECURITY_MASTER_SQL
from pregao.plans import build as bld
from pregao.plans import incremental as inc
from pregao.plans import ingest
from pregao.plans import tables as tb
from pregao.plans.store import read_table
from pregao.session import materialize, new_run_folder
from pregao.sources import archives
from pregao.sources.codes import BDI_CODES, MARKET_CODES
from pregao.sources.tables import input_path, read_archive_listing, read_input, read_quote_lines, read_quotes_input
from pregao.streaming.ingest_stream import read_lines_stream, start_stream_ingest


def _dataset(spark: SparkSession, dataset: str | None) -> str:
    return dataset or new_run_folder(spark)


# ---------------------------------------------------------------- scans and decoding


def latin1_text_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raw ``.txt`` file lines as Latin-1 text with file name and line number."""
    return decode.text_lines(read_quote_lines(spark, tables))


LATIN1_TEXT_SCAN_SQL = f"WITH {decode.LINES_SQL}\nSELECT source_file, line_no, value FROM lines"


def drop_header_trailer(spark: SparkSession, tables: str) -> DataFrame:
    """Lines left after dropping each file's first and last line by position."""
    return decode.drop_header_trailer(decode.text_lines(read_quote_lines(spark, tables)))


DROP_HEADER_TRAILER_SQL = f"WITH {decode.LINES_SQL},{decode.BODY_SQL}\nSELECT source_file, line_no, value FROM body"

_RECORDS = f"WITH {decode.LINES_SQL},{decode.BODY_SQL},{decode.RECORDS_SQL}\n"


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return decode.data_records(decode.text_lines(read_quote_lines(spark, tables)))


def fixed_width_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each record cut into its 26 raw fields."""
    return decode.split_fields(_records(spark, tables))


FIXED_WIDTH_SPLIT_SQL = _RECORDS + decode.RAW_FIELDS_SQL


def trim_text(spark: SparkSession, tables: str) -> DataFrame:
    """The five text fields, trimmed, with blanks and missing markers as null."""
    return decode.typed_records(_records(spark, tables), only=("CODNEG", "NOMRES", "ESPECI", "MODREF", "CODISI"))


TRIM_TEXT_SQL = _RECORDS + decode.typed_fields_sql(("CODNEG", "NOMRES", "ESPECI", "MODREF", "CODISI"))


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Trading and expiry dates of each record."""
    return decode.typed_records(_records(spark, tables), only=("DATA_PREGAO", "DATVEN"))


PARSE_DATES_SQL = _RECORDS + decode.typed_fields_sql(("DATA_PREGAO", "DATVEN"))


def implied_decimals(spark: SparkSession, tables: str) -> DataFrame:
    """The nine money fields as exact decimals."""
    return decode.money_fields(decode.text_lines(read_quote_lines(spark, tables)))


IMPLIED_DECIMALS_SQL = _RECORDS + decode.typed_fields_sql(MONEY_COLUMNS)


def parse_integers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten integer fields."""
    return decode.integer_fields(decode.text_lines(read_quote_lines(spark, tables)))


PARSE_INTEGERS_SQL = _RECORDS + decode.typed_fields_sql(INTEGER_COLUMNS)


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Typed quote rows of every raw file with one fixed schema."""
    return ingest.text_quote_rows(read_quote_lines(spark, tables))


CONFORM_SCHEMA_SQL = decode.QUOTES_FROM_LINES_SQL


def zip_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every member of every readable zip archive."""
    listing = read_archive_listing(spark, tables)
    lines = archives.member_lines(listing, archives.list_members(listing).where("member is not null"))
    return lines.select("archive", "member", "line_no", line_text(F.col("record")).alias("value"))


def zip_member_name(spark: SparkSession, tables: str) -> DataFrame:
    """The text file name each archive member is ingested under."""
    members = archives.list_members(read_archive_listing(spark, tables))
    return archives.with_file_names(members.where(F.col("member").isNotNull())).select("archive", "member", "source_file")


def union_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of plain files and zip archives together, overlaps kept."""
    return ingest.all_quote_rows(read_quote_lines(spark, tables), read_archive_listing(spark, tables))


def ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive member file (or unreadable archive): rows parsed and error."""
    return ingest.ingest_report(read_archive_listing(spark, tables))


# ---------------------------------------------------------------- writing jobs


def ingest_quotes(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Plain daily files to a freshly written quotes table; returns the table."""
    ds = _dataset(spark, dataset)
    quotes_path, _report = bld.ingest_text_files(spark, read_quote_lines(spark, tables), ds)
    return tb.without_partition(tb.read_quotes(spark, quotes_path))


INGEST_QUOTES_SQL = decode.QUOTES_FROM_LINES_SQL


def zip_ingest(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Zip archives to a freshly written quotes table; returns the table."""
    ds = _dataset(spark, dataset)
    listing = read_archive_listing(spark, tables)
    members = materialize(archives.list_members(listing))
    quotes_path = tb.table_path(ds, tb.QUOTES)
    tb.write_quotes(ingest.zip_quote_rows(listing, members, with_lineage=True), quotes_path, mode="replace", layout="local")
    stored = tb.read_quotes(spark, quotes_path, lineage=True)
    tb.write_small_table(ingest.archive_report(listing, members, stored), tb.table_path(ds, bld.REPORT))
    return tb.without_partition(tb.read_quotes(spark, quotes_path))


def quotes_sink(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Store the quotes as a year-partitioned table and read it back."""
    ds = _dataset(spark, dataset)
    path = tb.table_path(ds, tb.QUOTES)
    tb.write_quotes(read_quotes_input(spark, tables), path, mode="replace")
    return tb.without_partition(tb.read_quotes(spark, path))


# The stored table read back equals its input.
QUOTES_SINK_SQL = "SELECT * FROM quotes"


def master_sink(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Build the security master, store it, and read it back."""
    ds = _dataset(spark, dataset)
    inc.write_master_state(inc.master_state(read_quotes_input(spark, tables)), ds)
    return read_table(spark, tb.table_path(ds, tb.MASTER)).select(*MASTER_COLUMNS)


MASTER_SINK_SQL = SECURITY_MASTER_SQL


def dimension_export(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """CSV exports of the master and both code tables; returns the master export read back."""
    ds = _dataset(spark, dataset)
    _c, _t, _m, exports = bld.write_dimensions(spark, ds, read_quotes_input(spark, tables))
    return tb.read_csv_export(spark, exports["security_master"], MASTER_COLUMNS)


# Read back as text, the master export holds the master's rows and columns.
DIMENSION_EXPORT_SQL = SECURITY_MASTER_SQL


def full_build(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Build everything from the zip archives; returns the stored security master."""
    ds = _dataset(spark, dataset)
    result = bld.full_build(spark, read_archive_listing(spark, tables), ds)
    return read_table(spark, result.master).select(*MASTER_COLUMNS)


def catalog_scan(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Store the dimensions of the quotes, open all of them as a catalog, count each table."""
    ds = _dataset(spark, dataset)
    bld.write_dimensions(spark, ds, read_quotes_input(spark, tables))
    return bld.QuoteCatalog(spark, ds, quotes=input_path(tables, "quotes")).summary()


CATALOG_SCAN_SQL = f"""
SELECT 'quotes' AS "table", count(*) AS rows FROM quotes
UNION ALL SELECT 'security_master', count(DISTINCT CODISI) FROM quotes
UNION ALL SELECT 'codbdi', {len(BDI_CODES)}
UNION ALL SELECT 'tpmerc', {len(MARKET_CODES)}
"""


def incremental_ingest(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Load the daily files the ledger does not list as done; returns their rows."""
    ds = _dataset(spark, dataset)
    if dataset is None:
        inc.seed_ledger(spark, ds, read_input(spark, tables, "load_ledger"))
    return inc.incremental_ingest(spark, read_quote_lines(spark, tables), ds)


INCREMENTAL_INGEST_SQL = decode.QUOTES_FROM_LINES_SQL.replace(
    "FROM quote_lines WHERE", "FROM quote_lines WHERE source_file NOT IN (SELECT source_file FROM load_ledger WHERE status = 'done') AND"
)


def stream_ingest_quotes(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Stream the raw line files into the quotes table; returns the table."""
    ds = _dataset(spark, dataset)
    quotes_path = tb.table_path(ds, tb.QUOTES)
    # As a pattern, the path may be a folder of part files or a single file.
    lines = read_lines_stream(spark, input_path(tables, "quote_line[s]"))
    q = start_stream_ingest(lines, quotes_path, f"{ds}/_stream_checkpoint")
    q.awaitTermination()
    return tb.without_partition(tb.read_quotes(spark, quotes_path))


STREAM_INGEST_QUOTES_SQL = decode.QUOTES_FROM_LINES_SQL


def master_incremental_refresh(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Store the master of the quote history, then refresh it with the raw daily files."""
    ds = _dataset(spark, dataset)
    inc.write_master_state(inc.master_state(read_quotes_input(spark, tables)), ds)
    new_rows = ingest.text_quote_rows(read_quote_lines(spark, tables))
    refreshed = inc.refresh_master_state(inc.read_master_state(spark, ds), new_rows)
    inc.write_master_state(refreshed, ds)
    return inc.publish(inc.read_master_state(spark, ds))


# The refreshed master equals the master of the history and the new rows together.
MASTER_INCREMENTAL_REFRESH_SQL = (
    f"WITH {decode.LINES_SQL},{decode.BODY_SQL},{decode.RECORDS_SQL},\n"
    f"new_rows AS ({decode.typed_fields_sql(keys='')}),\n"
    "all_rows AS (SELECT * FROM quotes UNION ALL SELECT * FROM new_rows),\n"
    f"master AS ({SECURITY_MASTER_SQL.replace('FROM quotes', 'FROM all_rows')})\n"
    "SELECT * FROM master"
)
