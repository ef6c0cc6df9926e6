"""Ready-to-run jobs over folders of plain text files and archives, and upkeep of stored quotes.

Like the other jobs, each takes a folder of input tables, writes to a new run folder unless a
dataset is given, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.plans import build as bld
from pregao.plans import corrections as cor
from pregao.plans import incremental as inc
from pregao.plans import ingest
from pregao.plans import tables as tb
from pregao.plans.store import TableStore
from pregao.session import new_run_folder
from pregao.sources.tables import read_archive_listing, read_quote_lines, read_quotes_input, read_text_listing
from pregao.sources.text_files import file_lines


def _stored_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    return tb.without_partition(tb.read_quotes(spark, tb.table_path(dataset, tb.QUOTES)))


def text_file_ingest(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Whole text files to the quotes table; returns their rows with path and line number."""
    listing = read_text_listing(spark, tables)
    rows = ingest.text_quote_rows(file_lines(listing, whole_path=True), with_lineage=True)
    bld.replace_quotes(rows, dataset or new_run_folder(spark))
    return cor.file_records(listing)


def ingest_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that each plain text file gives."""
    listing = read_text_listing(spark, tables)
    return ingest.text_files_report(listing, ingest.text_quote_rows(file_lines(listing, whole_path=True), with_lineage=True))


def folder_build(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Build everything from archives and text files together; returns the stored quotes."""
    dataset = dataset or new_run_folder(spark)
    bld.folder_build(spark, read_archive_listing(spark, tables), read_text_listing(spark, tables), dataset)
    return _stored_quotes(spark, dataset)


def text_dataset(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Load text files into a new dataset, open it and return the cash-market quotes."""
    dataset = dataset or new_run_folder(spark)
    inc.incremental_ingest(spark, file_lines(read_text_listing(spark, tables), whole_path=True), dataset)
    bld.complete_dataset(spark, dataset)
    return bld.QuoteCatalog(spark, dataset).get_quotes(tpmerc="VISTA")


def clean_storage(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Store the quotes, replace them, delete what only the replaced version used, and read back."""
    path = tb.table_path(dataset or new_run_folder(spark), tb.QUOTES)
    for _ in range(2):
        tb.write_quotes(read_quotes_input(spark, tables), path)
    TableStore(spark, path).drop_replaced()
    return tb.without_partition(tb.read_quotes(spark, path))


def apply_corrections(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """Bring the stored quotes up to date with re-sent files; returns the updated table.

    Records without date or ticker are stored as ``set_aside`` in the dataset.
    """
    dataset = dataset or new_run_folder(spark)
    path = tb.table_path(dataset, tb.QUOTES)
    if not TableStore(spark, path).is_table():
        tb.write_quotes(read_quotes_input(spark, tables), path)
    newest, set_aside = cor.newest_records(read_text_listing(spark, tables))
    tb.write_small_table(set_aside, tb.table_path(dataset, "set_aside"))
    tb.write_quotes(cor.corrected(tb.read_quotes(spark, path), newest), path)
    return _stored_quotes(spark, dataset)


def unreadable_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Damaged fields and cut-off records of the raw daily files."""
    return cor.unreadable_fields(read_quote_lines(spark, tables))
