"""Whole builds of a quote dataset and the catalog that opens one.

:func:`full_build` runs the complete chain from a folder of zip archives: the
quotes table, both code tables, the security master, CSV exports for people
and a report of bad inputs. Each stage is its own Spark job and the stages talk
through the stored tables, so a build that stops midway leaves the previous
dataset readable and can simply be run again.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.layout import MASTER_COLUMNS
from pregao.operators.master import sort_master
from pregao.plans import query as qry
from pregao.plans import tables as tb
from pregao.plans.incremental import BUILT_AFTER, last_entry, master_state, refresh_stored_master, write_master_state
from pregao.plans.ingest import archive_report, text_files_report, text_quote_rows, text_report, zip_quote_rows
from pregao.plans.store import TableStore, read_table
from pregao.session import materialize
from pregao.sources.archives import chosen_members, damaged_members, list_members, zip_paths
from pregao.sources.codes import codbdi_table, tpmerc_table
from pregao.sources.text_files import file_lines

REPORT = "ingest_report"


@dataclass
class BuildResult:
    quotes: str
    master: str
    codbdi: str
    tpmerc: str
    exports: dict[str, str]
    report: str


def write_code_tables(spark: SparkSession, dataset: str) -> tuple[str, str]:
    return tuple(tb.write_small_table(df, tb.table_path(dataset, name)) for name, df in ((tb.CODBDI, codbdi_table(spark)), (tb.TPMERC, tpmerc_table(spark))))


def write_dimensions(spark: SparkSession, dataset: str, quotes: DataFrame | None = None) -> tuple[str, str, str, dict[str, str]]:
    """Code tables, master and CSV exports of ``quotes``, by default those stored in the dataset.

    The master is stored with its merge state (latest date and history
    arrays) next to the six published columns, so later loads can refresh it
    from new rows alone.
    """
    codbdi_path, tpmerc_path = write_code_tables(spark, dataset)
    master_path = tb.table_path(dataset, tb.MASTER)
    if quotes is None:
        refresh_stored_master(spark, dataset)
    else:
        write_master_state(master_state(quotes), dataset)
    stored_master = sort_master(read_table(spark, tb.table_path(dataset, tb.MASTER)).select(*MASTER_COLUMNS))
    export_root = tb.table_path(dataset, tb.EXPORTS)
    exports = {
        "security_master": tb.export_csv(stored_master, f"{export_root}/security_master"),
        "codbdi": tb.export_csv(read_table(spark, codbdi_path), f"{export_root}/codbdi"),
        "tpmerc": tb.export_csv(read_table(spark, tpmerc_path), f"{export_root}/tpmerc"),
    }
    return codbdi_path, tpmerc_path, master_path, exports


def replace_quotes(rows: DataFrame, dataset: str) -> None:
    """Store freshly parsed rows as the whole quotes table; files loaded earlier count as not loaded."""
    notes = {BUILT_AFTER: last_entry(rows.sparkSession, dataset)}
    tb.write_quotes(rows, tb.table_path(dataset, tb.QUOTES), mode="replace", layout="local", notes=notes)


def complete_dataset(spark: SparkSession, dataset: str) -> None:
    """After loading daily files: bring the master up to date and add missing code tables."""
    refresh_stored_master(spark, dataset)
    if not all(TableStore(spark, tb.table_path(dataset, name)).is_table() for name in (tb.CODBDI, tb.TPMERC)):
        write_code_tables(spark, dataset)


def full_build(spark: SparkSession, listing: DataFrame, dataset: str) -> BuildResult:
    """Build everything from a binary listing of zip archives into ``dataset``.

    With no archive in the listing the stored quotes are left as they are and
    the dimensions are rebuilt from them.
    """
    members = materialize(list_members(listing))
    quotes_path = tb.table_path(dataset, tb.QUOTES)
    if zip_paths(listing).isEmpty():
        if not TableStore(spark, quotes_path).is_table():
            raise FileNotFoundError(f"no archives to build from and no quotes table at {quotes_path}")
        codbdi_path, tpmerc_path, master_path, exports = write_dimensions(spark, dataset)
        return BuildResult(quotes_path, master_path, codbdi_path, tpmerc_path, exports, tb.table_path(dataset, REPORT))
    replace_quotes(zip_quote_rows(listing, members, with_lineage=True), dataset)
    stored = tb.read_quotes(spark, quotes_path, lineage=True)
    report_path = tb.write_small_table(archive_report(listing, members, stored), tb.table_path(dataset, REPORT))
    codbdi_path, tpmerc_path, master_path, exports = write_dimensions(spark, dataset)
    return BuildResult(quotes_path, master_path, codbdi_path, tpmerc_path, exports, report_path)


def folder_build(spark: SparkSession, archives: DataFrame, texts: DataFrame, dataset: str) -> BuildResult:
    """Build everything from binary listings of zip archives and of plain text files together.

    A text file with the name of a file taken from an archive is an earlier
    unzipped copy and is left out. Unreadable archives are skipped and reported.
    """
    members = materialize(list_members(archives))
    name = F.substring_index("path", "/", -1)
    both = materialize(chosen_members(members).join(texts.select(name.alias("source_file")).distinct(), "source_file"))
    unzipped = both.join(damaged_members(archives, both), ["archive", "member"], "left_anti").select("source_file")
    used = texts.join(materialize(unzipped), name == F.col("source_file"), "left_anti")
    rows = zip_quote_rows(archives, members, with_lineage=True)
    replace_quotes(rows.unionByName(text_quote_rows(file_lines(used, whole_path=True), with_lineage=True)), dataset)
    stored = tb.read_quotes(spark, tb.table_path(dataset, tb.QUOTES), lineage=True)
    report = archive_report(archives, members, stored).unionByName(text_files_report(used, stored))
    report_path = tb.write_small_table(report, tb.table_path(dataset, REPORT))
    codbdi_path, tpmerc_path, master_path, exports = write_dimensions(spark, dataset)
    return BuildResult(tb.table_path(dataset, tb.QUOTES), master_path, codbdi_path, tpmerc_path, exports, report_path)


def ingest_text_files(spark: SparkSession, quote_lines: DataFrame, dataset: str) -> tuple[str, str]:
    """Plain daily files to the quotes table (replacing it) and a per-file report.

    With no input lines at all the stored table is left as it is.
    """
    quotes_path = tb.table_path(dataset, tb.QUOTES)
    if quote_lines.isEmpty():
        return quotes_path, tb.table_path(dataset, REPORT)
    replace_quotes(text_quote_rows(quote_lines, with_lineage=True), dataset)
    stored = tb.read_quotes(spark, quotes_path, lineage=True)
    report_path = tb.write_small_table(text_report(quote_lines, stored), tb.table_path(dataset, REPORT))
    return quotes_path, report_path


class QuoteCatalog:
    """An opened dataset: quotes (lazy), security master (cached) and code tables.

    Opening fails with ``FileNotFoundError`` when any of the four tables is
    missing. ``quotes`` names a quotes table kept outside the dataset. The master is small (one row per ISIN) and every search reads it,
    so it is cached; the quotes stay lazy so each query prunes its own scan.
    """

    def __init__(self, spark: SparkSession, dataset: str, quotes: str | None = None):
        self.spark = spark
        self.dataset = dataset.rstrip("/")
        missing = [
            name
            for name in (*(() if quotes else (tb.QUOTES,)), tb.MASTER, tb.CODBDI, tb.TPMERC)
            if not TableStore(spark, tb.table_path(self.dataset, name)).is_table()
        ]
        if missing:
            raise FileNotFoundError(f"missing tables in {self.dataset}: {', '.join(missing)}")
        self.quotes = tb.read_quotes(spark, quotes or tb.table_path(self.dataset, tb.QUOTES))
        self.master = read_table(spark, tb.table_path(self.dataset, tb.MASTER)).select(*MASTER_COLUMNS).cache()
        self.codbdi = read_table(spark, tb.table_path(self.dataset, tb.CODBDI))
        self.tpmerc = read_table(spark, tb.table_path(self.dataset, tb.TPMERC))

    def get_quotes(self, **kwargs) -> DataFrame:
        return qry.get_quotes(self.quotes, self.master, **kwargs)

    def find_assets(self, query: str, regex: bool = False) -> DataFrame:
        from pregao.operators.search import find_assets

        return find_assets(self.master, query, regex)

    def asset_info(self, query: str, regex: bool = False) -> DataFrame:
        """The first asset the search finds (zero or one row); warns when it finds several."""
        from pregao.operators.search import find_assets, first_match

        if find_assets(self.master, query, regex).limit(2).count() > 1:
            warnings.warn(f"{query!r} matches several assets; returning the first in master order", stacklevel=2)
        return first_match(self.master, query, regex)

    def list_tickers(self, asset_type: str = "acoes") -> DataFrame:
        from pregao.operators.search import list_tickers

        return list_tickers(self.master, asset_type)

    def summary(self) -> DataFrame:
        """One row per table with its row count."""
        parts = [
            self.quotes.select(F.lit(tb.QUOTES).alias("table")),
            self.master.select(F.lit(tb.MASTER).alias("table")),
            self.codbdi.select(F.lit(tb.CODBDI).alias("table")),
            self.tpmerc.select(F.lit(tb.TPMERC).alias("table")),
        ]
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
