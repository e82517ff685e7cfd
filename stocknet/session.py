"""Session-level helpers: run parameters and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Settings a caller may put on the session to steer the jobs.
AS_OF_KEY = "stocknet.as_of"
OUTPUT_DIR_KEY = "stocknet.output.dir"


def run_date(spark: SparkSession, default: date) -> date:
    """Run date from the session setting ``stocknet.as_of`` (ISO text), else ``default``."""
    text = spark.conf.get(AS_OF_KEY, None)
    return date.fromisoformat(text) if text else default


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a private folder, created and
    registered here; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or stocknet.output.dir) to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="stocknet-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``stocknet.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/stocknet-output"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the output root for one run's tables."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to a folder of its own and read back, for steps that several others build on."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.partitionBy(*partitions).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)
