"""The security master kept up to date while daily files arrive.

Each micro-batch of whole files is merged into the stored master. Merging takes minima and unions
of sets, so files may come in any order, and a batch that is replayed after a restart, or a file
that is sent twice, changes nothing. The stream's checkpoint keeps which files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pregao.operators.decode import quotes_from_lines
from pregao.operators.master import master_state, publish, refresh_master_state
from pregao.plans import incremental as inc
from pregao.plans import tables as tb
from pregao.plans.store import TableStore
from pregao.sources.tables import input_path
from pregao.streaming.ingest_stream import read_lines_stream


def start_master_stream(lines: DataFrame, dataset: str, checkpoint: str) -> StreamingQuery:
    """Merge all raw lines that have arrived into the dataset's master, then stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = inc.read_master_state(batch.sparkSession, dataset)
        inc.write_master_state(refresh_master_state(state, quotes_from_lines(batch)), dataset)

    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_master(spark: SparkSession, history: DataFrame, tables: str, dataset: str) -> DataFrame:
    """The master of ``history``, if none is stored yet, and of the ``quote_lines`` that have arrived."""
    if not TableStore(spark, tb.table_path(dataset, tb.MASTER)).is_table():
        inc.write_master_state(master_state(history), dataset)
    # As a pattern, the path may be a folder of part files or a single file.
    lines = read_lines_stream(spark, input_path(tables, "quote_line[s]"))
    start_master_stream(lines, dataset, f"{dataset}/_master_stream").awaitTermination()
    return publish(inc.read_master_state(spark, dataset))
