"""Incremental loading of daily files with a load ledger, and master refresh.

The ledger records every load attempt of a daily file: ``entry_id,
source_file, status, started_at, finished_at, rows_loaded`` plus the ``run_id``
of the run that wrote it. A file counts as loaded once any entry for it is
``done``; ``started`` (interrupted) and ``failed`` entries mean it is loaded
again in full.

One run goes through three commits, each an all-or-nothing segment:

1. ``started`` entries for the files it is about to load;
2. the quote rows of those files, appended to the quotes table under the
   run's id;
3. ``done`` entries with the row count of each file, counted from what step 2
   stored.

A run that stops after step 2 is finished by the next run: its rows are
already visible, so only its ``done`` entries are written. A run that stops
earlier left nothing visible in the quotes table and its files are simply
loaded again. Running twice in a row adds nothing the second time.

The security master can be refreshed from newly loaded rows alone. Its stored
form (:func:`pregao.operators.master.master_state`) keeps, next to the six
published columns, the latest trading date and the two history arrays, so old
and new rows combine with the same ``min`` and set aggregates that build it
from scratch, and the result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pregao.layout import LINEAGE_COLUMN, QUOTES_SCHEMA
from pregao.operators.decode import conform_schema, quotes_from_lines, text_lines
from pregao.operators.master import master_state, publish, refresh_master_state
from pregao.plans import tables as tb
from pregao.plans.store import TableStore
from pregao.session import materialize

LEDGER = "load_ledger"
COVERED = "covered_quote_writes"
BUILT_AFTER = "ledger_entries_before_build"
LEDGER_SCHEMA = (
    "entry_id bigint, source_file string, status string, started_at timestamp, "
    "finished_at timestamp, rows_loaded bigint, run_id string"
)


def ledger_path(dataset: str) -> str:
    return tb.table_path(dataset, LEDGER)


def read_ledger(spark: SparkSession, dataset: str) -> DataFrame:
    store = TableStore(spark, ledger_path(dataset))
    if not store.is_table():
        return spark.createDataFrame([], LEDGER_SCHEMA)
    df = store.read()
    cols = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols])


def seed_ledger(spark: SparkSession, dataset: str, entries: DataFrame) -> None:
    """Start a dataset's ledger from earlier load attempts (without run ids)."""
    data = entries.select(
        "entry_id", "source_file", "status", "started_at", "finished_at", "rows_loaded", F.lit(None).cast("string").alias("run_id")
    )
    TableStore(spark, ledger_path(dataset)).replace(_ledger_columns(data))


def _ledger_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with exactly the ledger's columns and types."""
    fields = [c.split() for c in LEDGER_SCHEMA.split(", ")]
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


def _append_ledger(spark: SparkSession, dataset: str, rows: DataFrame, token: str) -> None:
    TableStore(spark, ledger_path(dataset)).append(_ledger_columns(rows), token=token)


def last_entry(spark: SparkSession, dataset: str) -> int:
    """The greatest ledger entry id, -1 for an empty ledger."""
    return read_ledger(spark, dataset).agg(F.coalesce(F.max("entry_id"), F.lit(-1))).first()[0]


def valid_ledger(spark: SparkSession, dataset: str) -> DataFrame:
    """Ledger entries since the quotes table was last built.

    A build notes the last entry with the table that it replaces, so earlier
    loads stop counting in the same commit that removes their rows.
    """
    quotes = TableStore(spark, tb.table_path(dataset, tb.QUOTES)).manifest()
    built_after = quotes.notes.get(BUILT_AFTER, -1) if quotes else -1
    return read_ledger(spark, dataset).where(F.col("entry_id") > built_after)


def loaded_files(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("status") == "done").select("source_file").distinct()


def _numbered(spark: SparkSession, dataset: str, rows: DataFrame) -> DataFrame:
    """Give new ledger rows ids after the greatest existing one, in file-name order.

    A run's new entries are one per file it loads, so this small numbering
    runs in one task; the greatest existing id is a single value.
    """
    top = last_entry(spark, dataset)
    w = Window.orderBy("source_file", "status")
    return rows.withColumn("entry_id", F.lit(top) + F.row_number().over(w))


def _run_token(run_id: str, step: str) -> str:
    return f"{run_id}:{step}"


def _stored_rows(spark: SparkSession, quotes_path: str, run_id: str, files: DataFrame) -> DataFrame:
    """The stored rows of a run: its own segment, or its files' rows if that was merged since."""
    token = _run_token(run_id, "rows")
    own = [s.name for s in TableStore(spark, quotes_path).current() if s.token == token]
    rows = tb.read_quotes(spark, quotes_path, lineage=True, segments=own or None)
    return rows if own else rows.join(files, LINEAGE_COLUMN, "left_semi")


def _finish(spark: SparkSession, dataset: str, quotes_path: str, run_id: str) -> None:
    """Write ``done`` entries of ``run_id`` with counts from its stored rows."""
    files = read_ledger(spark, dataset).where((F.col("run_id") == run_id) & (F.col("status") == "started"))
    files = files.groupBy(LINEAGE_COLUMN).agg(F.min("started_at").alias("started_at"))
    counts = _stored_rows(spark, quotes_path, run_id, files).groupBy(LINEAGE_COLUMN).agg(F.count(F.lit(1)).alias("rows_loaded"))
    done = files.join(counts, LINEAGE_COLUMN, "left").select(
        LINEAGE_COLUMN,
        F.lit("done").alias("status"),
        "started_at",
        F.current_timestamp().alias("finished_at"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.lit(run_id).alias("run_id"),
    )
    _append_ledger(spark, dataset, _numbered(spark, dataset, done), _run_token(run_id, "done"))


def recover_interrupted(spark: SparkSession, dataset: str, quotes_path: str) -> None:
    """Close the runs that stopped midway, so that each is looked at once.

    If a run's rows were stored, its ``done`` entries are written; otherwise
    its files are entered as ``failed`` and will be loaded again.
    """
    ledger = valid_ledger(spark, dataset).where(F.col("run_id").isNotNull())
    started = ledger.where(F.col("status") == "started")
    closed = ledger.where(F.col("status") != "started").select("run_id").distinct()
    store = TableStore(spark, quotes_path)
    for row in started.select("run_id").distinct().join(closed, "run_id", "left_anti").collect():
        run_id = row["run_id"]
        if store.has_token(_run_token(run_id, "rows")):
            _finish(spark, dataset, quotes_path, run_id)
        else:
            failed = started.where(F.col("run_id") == run_id).drop("entry_id").withColumn("status", F.lit("failed"))
            failed = failed.withColumn("finished_at", F.current_timestamp())
            _append_ledger(spark, dataset, _numbered(spark, dataset, failed), _run_token(run_id, "failed"))


def pending_files(spark: SparkSession, quote_lines: DataFrame, dataset: str) -> DataFrame:
    """Daily files present in the input but without a ``done`` ledger entry."""
    files = text_lines(quote_lines).select("source_file").distinct()
    return files.join(loaded_files(valid_ledger(spark, dataset)), "source_file", "left_anti")


def incremental_ingest(spark: SparkSession, quote_lines: DataFrame, dataset: str, run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Load the daily files not yet loaded; return their quote rows as stored.

    ``stop_after`` (``'started'`` or ``'rows'``) ends the run after that commit,
    which is how an interrupted run is simulated in tests.
    """
    quotes_path = tb.table_path(dataset, tb.QUOTES)
    recover_interrupted(spark, dataset, quotes_path)
    pending = materialize(pending_files(spark, quote_lines, dataset))
    if pending.isEmpty():
        return spark.createDataFrame([], QUOTES_SCHEMA)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    started = pending.select(
        LINEAGE_COLUMN,
        F.lit("started").alias("status"),
        F.current_timestamp().alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("bigint").alias("rows_loaded"),
        F.lit(run_id).alias("run_id"),
    )
    _append_ledger(spark, dataset, _numbered(spark, dataset, started), _run_token(run_id, "started"))
    if stop_after == "started":
        return spark.createDataFrame([], QUOTES_SCHEMA)
    rows = quotes_from_lines(quote_lines.join(pending, "source_file", "left_semi"), with_lineage=True)
    tb.write_quotes(rows, quotes_path, mode="append", token=_run_token(run_id, "rows"), layout="local")
    if stop_after != "rows":
        _finish(spark, dataset, quotes_path, run_id)
    return conform_schema(_stored_rows(spark, quotes_path, run_id, pending))


# ---------------------------------------------------------------- stored master state

def write_master_state(state: DataFrame, dataset: str, covered: list[str] | None = None) -> str:
    """Store the master; ``covered`` names the quote writes whose rows it holds."""
    return TableStore(state.sparkSession, tb.table_path(dataset, tb.MASTER)).replace(state, notes={COVERED: covered or []})


def read_master_state(spark: SparkSession, dataset: str) -> DataFrame:
    return TableStore(spark, tb.table_path(dataset, tb.MASTER)).read()


def refresh_stored_master(spark: SparkSession, dataset: str) -> None:
    """Bring the stored master up to date with the stored quotes.

    Only quote segments that the master doesn't cover yet are read, whichever
    run stored them. It is built anew when there is none, or when rows that it
    covers were replaced or merged with others that it doesn't cover.
    """
    quotes_path = tb.table_path(dataset, tb.QUOTES)
    segments = TableStore(spark, quotes_path).current()
    stored = TableStore(spark, tb.table_path(dataset, tb.MASTER)).manifest()
    covered = set(stored.notes.get(COVERED, [])) if stored else set()
    writes = {w for s in segments for w in s.writes()}
    new = [s for s in segments if not s.writes() <= covered]
    if covered and covered <= writes and not any(s.writes() & covered for s in new):
        if not new:
            return
        rows = tb.read_quotes(spark, quotes_path, segments=[s.name for s in new])
        state = refresh_master_state(read_master_state(spark, dataset), rows)
    else:
        state = master_state(tb.read_quotes(spark, quotes_path, segments=[s.name for s in segments]))
    write_master_state(state, dataset, sorted(writes))
