"""Stored tables whose replacement is atomic and whose appends are all-or-nothing.

A table is one Parquet folder partitioned first by ``segment``, with one small manifest for each
version of the table::

    <table>/segment=1a2b3c4d5e6f/trade_year=2024/part-....parquet
    <table>/_versions/000000002.json

A manifest lists the segments that make up the table, their merged schema, the tokens of all loads
they hold and a few notes. It is written under a temporary name once Spark has committed the rows
and then renamed, so readers see either the old version or the new one, and a stopped write leaves
nothing that they look at. An append may carry a token (a run, a stream batch): while the table
holds it, the same append is skipped, which makes retries idempotent. Compaction keeps the tokens,
a replacement starts without any. Writers are meant to run one at a time per table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_COLUMN = "segment"
VERSIONS = "_versions"
# Folders of segments and manifests that this process wrote, by table; only these are ever deleted.
_written_here: dict[str, set[str]] = defaultdict(set)
_MANIFEST = re.compile(r"^(\d{9})\.json$")


@dataclass
class Segment:
    """One write; ``holds`` names the earlier writes that a compaction merged into it."""

    name: str
    token: str | None = None
    holds: list[str] = field(default_factory=list)

    def writes(self) -> set[str]:
        return set(self.holds or [self.name])


@dataclass
class Manifest:
    version: int
    schema: dict
    segments: list[Segment]
    tokens: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def _merged(old: T.StructType, new: T.StructType) -> T.StructType:
    """The fields of both; those of either may be missing in the other's files."""
    return T.StructType([*old.fields, *(f for f in new.fields if f.name not in old.names)])


class TableStore:
    """A folder of Parquet segments and manifests; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _load(self, name: str) -> Manifest | None:
        fs, path = self._file(f"{VERSIONS}/{name}")
        jvm = self.spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            found = json.loads(reader.readLine() or "")
            return Manifest(**{**found, "segments": [Segment(**s) for s in found["segments"]]})
        except (ValueError, KeyError, TypeError):
            return None  # not a complete manifest
        finally:
            reader.close()

    def manifest(self) -> Manifest | None:
        """The newest complete manifest."""
        fs, folder = self._file(VERSIONS)
        if not fs.exists(folder):
            return None
        names = sorted((n for s in fs.listStatus(folder) if _MANIFEST.match(n := s.getPath().getName())), reverse=True)
        return next((m for n in names if (m := self._load(n))), None)

    def current(self) -> list[Segment]:
        found = self.manifest()
        return found.segments if found else []

    def is_table(self) -> bool:
        return self.manifest() is not None

    def has_token(self, token: str) -> bool:
        found = self.manifest()
        return found is not None and token in found.tokens

    def read(self, columns: Sequence[str] | None = None, segments: Iterable[str] | None = None) -> DataFrame:
        """The rows of the current version, or of some of its segments alone."""
        found = self.manifest()
        if not found:
            raise FileNotFoundError(f"no committed table at {self.path}")
        names = [s.name for s in found.segments] if segments is None else list(segments)
        schema = T.StructType.fromJson(found.schema)
        df = self.spark.read.schema(schema.add(SEGMENT_COLUMN, "string")).parquet(self.path)
        df = df.where(F.col(SEGMENT_COLUMN).isin(names)).drop(SEGMENT_COLUMN)
        return df.select(*columns) if columns else df

    def _commit(self, version: int, manifest: Manifest) -> None:
        fs, draft = self._file(f"{VERSIONS}/.draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(asdict(manifest)).encode("utf-8")))
        finally:
            out.close()
        _, final = self._file(f"{VERSIONS}/{version:09d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.path}")
        _written_here[self.path].add(f"{VERSIONS}/{version:09d}.json")

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        name = uuid.uuid4().hex[:12]
        data = df.withColumn(SEGMENT_COLUMN, F.lit(name))
        data.write.mode("append").option("compression", "snappy").partitionBy(SEGMENT_COLUMN, *partition_by).parquet(self.path)
        _written_here[self.path].add(f"{SEGMENT_COLUMN}={name}")
        return name

    def _next_version(self) -> int:
        """After every version there is a file for, complete or not."""
        fs, folder = self._file(VERSIONS)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(m[1]) for n in names if (m := _MANIFEST.match(n))), default=0) + 1

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), notes: dict | None = None) -> str:
        """Write ``df`` as the whole table; readers switch to it once it commits."""
        name, version = self._write(df, partition_by), self._next_version()
        self._commit(version, Manifest(version, df.schema.jsonValue(), [Segment(name)], [], notes or {}))
        return name

    def compact(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Replace the table by ``df``, the same rows in another layout; tokens and notes stay."""
        old = self.manifest()
        name, version = self._write(df, partition_by), self._next_version()
        holds = sorted(n for s in old.segments for n in s.writes())
        self._commit(version, Manifest(version, df.schema.jsonValue(), [Segment(name, None, holds)], old.tokens, old.notes))
        return name

    def append(self, df: DataFrame, partition_by: Sequence[str] = (), token: str | None = None) -> str | None:
        """Add ``df`` as a segment; with a ``token`` that the table holds, do nothing and return ``None``."""
        old = self.manifest()
        if old and token is not None and token in old.tokens:
            return None
        name, version = self._write(df, partition_by), self._next_version()
        schema = _merged(T.StructType.fromJson(old.schema), df.schema) if old else df.schema
        segments, tokens = (old.segments, old.tokens) if old else ([], [])
        tokens = tokens + [token] if token is not None else tokens
        self._commit(version, Manifest(version, schema.jsonValue(), [*segments, Segment(name, token)], tokens, old.notes if old else {}))
        return name

    def drop_replaced(self) -> int:
        """Delete the segments and manifests that this process wrote and has replaced since; returns how many.

        Those of the current version, of other writers and of unfinished writes are left alone.
        Manifests go first, oldest first, so that no manifest ever names a deleted segment.
        """
        found = self.manifest()
        if not found:
            return 0
        needed = {f"{SEGMENT_COLUMN}={s.name}" for s in found.segments} | {f"{VERSIONS}/{found.version:09d}.json"}
        gone = sorted(_written_here[self.path] - needed)
        for name in gone:
            fs, path = self._file(name)
            fs.delete(path, True)
            _written_here[self.path].discard(name)
        return len(gone)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table: the current version of a store, or a plain Parquet path."""
    store = TableStore(spark, path)
    if store.is_table():
        return store.read()
    return spark.read.parquet(path)
