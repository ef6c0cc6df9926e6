"""Intermediate tables of one run, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pregao.session import checkpoint_dir


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one run.

    Saving a table cuts its lineage, so a lost executor costs at most the step in progress.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back; a name can be used once."""
        path = f"{self.path}/{name}"
        self.free()
        df.write.mode("error").option("compression", "zstd").parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def free(self) -> None:
        """Let Spark delete the shuffle files of finished steps, which it does once the driver's garbage is collected."""
        self.spark.sparkContext._jvm.System.gc()

    def save_measured(self, df: DataFrame, name: str, *figures: Column) -> tuple[DataFrame, tuple]:
        """Like ``save``, with aggregates of the rows taken in the same pass."""
        seen = Observation()
        saved = self.save(df.observe(seen, *[f.alias(f"f{i}") for i, f in enumerate(figures)]), name)
        return saved, tuple(seen.get[f"f{i}"] for i in range(len(figures)))

    def drop(self, *names: str) -> None:
        """Delete tables that this run saved and no longer needs."""
        for name in names:
            path = f"{self.path}/{name}"
            if path in self._made:
                p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
                self._made.remove(path)

    def keep(self, *names: str) -> None:
        """Delete all tables of this run but those named."""
        kept = {f"{self.path}/{name}" for name in names}
        self.drop(*[path.removeprefix(f"{self.path}/") for path in self._made if path not in kept])
