"""Structured Streaming ingestion of daily quote files as they arrive.

Two landing forms are supported:

* raw daily text files, read as a ``binaryFile`` stream (each file arrives
  whole and is cut into numbered lines inside the batch), or
* raw lines ``(source_file, line_no, record)`` arriving as Parquet files, each
  holding complete daily files.

Every micro-batch is decoded exactly like a batch ingestion (header and
trailer dropped by position within each daily file) and appended to the
quotes table through ``foreachBatch``.

Exactly once: the stream's checkpoint records which landing files each batch
took, and each batch is appended under a token made of the checkpoint
location and the batch id. A batch that is replayed after a restart finds its
token already committed and writes nothing, so a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pregao.operators.decode import quotes_from_lines
from pregao.plans import tables as tb
from pregao.sources.text_files import TEXT_GLOB, file_lines

LINES_SCHEMA = "source_file string, line_no bigint, record binary"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_lines_stream(spark: SparkSession, landing: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw lines from Parquet files appearing in ``landing``."""
    r = spark.readStream.schema(LINES_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def read_text_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of whole raw ``.txt`` files ``(path, content)`` appearing in ``landing``."""
    r = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", TEXT_GLOB)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(landing).select("path", "content")


def start_stream_ingest(lines: DataFrame, quotes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the decoded rows of each micro-batch to the quotes table.

    ``lines`` is either stream above. With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running and
    picks up new files as they land.
    """
    whole_files = "content" in lines.columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = quotes_from_lines(file_lines(batch) if whole_files else batch, with_lineage=True)
        tb.write_quotes(rows, quotes_path, mode="append", token=f"stream:{checkpoint}:{batch_id}", layout="local")

    w = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
