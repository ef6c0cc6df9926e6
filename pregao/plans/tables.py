"""Writing and reading the stored tables of a quote dataset.

A dataset folder holds::

    quotes/          quote rows, partitioned by trade_year (a TableStore)
    security_master/ one row per ISIN (a TableStore)
    codbdi/, tpmerc/ the two code tables (TableStores)
    exports/         CSV copies of the master and code tables for people

Quote rows are always sorted by year, ticker and date inside each written
file, so Parquet row-group statistics let ticker and date filters skip most of
the data. Two layouts decide how rows reach the write tasks:

* ``rebalance`` (rewriting an existing table): a ``REBALANCE`` hint on
  ``(trade_year, CODNEG)`` gives each task whole tickers of one year. Adaptive
  execution plans it from the measured shuffle, coalescing small partitions
  and splitting a heavily traded ticker across several tasks, with no sampling
  pass over the input.
* ``local`` (ingesting raw files): no shuffle at all. A daily or monthly file
  covers one trading year, so each input task already writes one year's
  partition, and the local sort orders it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.layout import LINEAGE_COLUMN, PARTITION_COLUMN, QUOTE_COLUMNS, QUOTES_SCHEMA
from pregao.plans.store import TableStore, read_table

QUOTES = "quotes"
MASTER = "security_master"
CODBDI = "codbdi"
TPMERC = "tpmerc"
EXPORTS = "exports"


def table_path(dataset: str, name: str) -> str:
    return f"{dataset.rstrip('/')}/{name}"


def _layout_for_write(df: DataFrame, layout: str) -> DataFrame:
    cols = [F.col(c) for c in QUOTE_COLUMNS]
    if LINEAGE_COLUMN in df.columns:
        cols.append(F.col(LINEAGE_COLUMN))
    out = df.select(*cols, F.year("DATA_PREGAO").alias(PARTITION_COLUMN))
    order = [F.col(PARTITION_COLUMN), F.col("CODNEG"), F.col("DATA_PREGAO")]
    if layout == "rebalance":
        out = out.hint("rebalance", PARTITION_COLUMN, "CODNEG")
    elif layout != "local":
        raise ValueError(f"unknown layout {layout!r}")
    return out.sortWithinPartitions(*order)


def write_quotes(
    df: DataFrame, path: str, mode: str = "replace", token: str | None = None, layout: str = "rebalance", notes: dict | None = None
) -> str | None:
    """Store quote rows (26 columns, optionally with ``source_file`` lineage).

    ``mode='replace'`` swaps in a new table atomically; ``mode='append'`` adds
    the rows as one all-or-nothing segment, skipped if ``token`` was already
    committed. ``notes`` are kept with a replaced table. ``layout`` is ``'rebalance'`` or ``'local'`` (see above).
    Returns the new segment's name, or ``None`` for a skipped append.
    """
    store = TableStore(df.sparkSession, path)
    data = _layout_for_write(df, layout)
    if mode == "replace":
        return store.replace(data, partition_by=[PARTITION_COLUMN], notes=notes)
    if mode == "append":
        return store.append(data, partition_by=[PARTITION_COLUMN], token=token)
    raise ValueError(f"unknown mode {mode!r}")


def _replaced(df: DataFrame, path: str) -> str:
    TableStore(df.sparkSession, path).replace(df)
    return path


def read_quotes(spark: SparkSession, path: str, lineage: bool = False, segments: Sequence[str] | None = None) -> DataFrame:
    """The stored quote rows: 26 typed columns plus ``trade_year`` for pruning.

    With ``lineage`` the ``source_file`` column is kept too (null for rows
    stored without it). ``segments`` reads only the rows of those writes.
    """
    df = read_table(spark, path) if segments is None else TableStore(spark, path).read(segments=segments)
    cols = [F.col(c).cast(QUOTES_SCHEMA[c].dataType).alias(c) for c in QUOTE_COLUMNS]
    if PARTITION_COLUMN in df.columns:
        cols.append(F.col(PARTITION_COLUMN).cast("int").alias(PARTITION_COLUMN))
    if lineage:
        cols.append(F.col(LINEAGE_COLUMN) if LINEAGE_COLUMN in df.columns else F.lit(None).cast("string").alias(LINEAGE_COLUMN))
    return df.select(*cols)


def compact_quotes(spark: SparkSession, path: str) -> str | None:
    """Rewrite the stored quotes as one segment with the rebalanced layout.

    Daily appends leave many small segments; compaction reads the current
    version (lineage kept) and writes it back with ``layout='rebalance'``, so
    each year's tickers end up in few, well-sorted files. Which loads the table
    holds stays known. Readers move to the new version only once it has
    committed; the old files are left in place.
    """
    current = read_quotes(spark, path, lineage=True).drop(PARTITION_COLUMN)
    return TableStore(spark, path).compact(_layout_for_write(current, "rebalance"), partition_by=[PARTITION_COLUMN])


def without_partition(df: DataFrame) -> DataFrame:
    return df.drop(PARTITION_COLUMN)


def write_small_table(df: DataFrame, path: str) -> str:
    """Store a small table (code table, report), replacing any earlier one; returns the table path."""
    return _replaced(df, path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header; null becomes an empty field.

    Each export goes to a new folder under ``path`` so that an earlier export
    is never removed; the folder name is returned.
    """
    import uuid

    target = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


# Read option standing for "no null text": an empty unquoted field is then
# null and a quoted empty field ("") stays an empty string, as written.
NULL_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back as text: empty fields are null, ``""`` is ``''``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
