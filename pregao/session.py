"""Spark session settings suited to the quote jobs, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting) and UTC dates.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pregao", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restart state write there, never to a
    machine-local temporary folder. Raises when the setting is missing.
    """
    d = shared_checkpoint_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d


def new_run_folder(spark: SparkSession) -> str:
    """A fresh folder for one run's output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pregao-runs/{uuid.uuid4().hex}"


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or ``None`` when none is configured.

    The context's checkpoint folder is set from ``spark.checkpoint.dir`` only
    when it has none yet, so repeated calls create no new folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
    return configured or current


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, cutting its lineage.

    Used for small intermediate results that a job reads more than once.
    Without a configured folder the DataFrame is returned as it is, with a
    warning, and is recomputed where it is used again.
    """
    if shared_checkpoint_dir(df.sparkSession) is None:
        warnings.warn("spark.checkpoint.dir is not set; intermediate results are recomputed", stacklevel=2)
        return df
    return df.checkpoint(eager=True)
