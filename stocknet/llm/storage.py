"""Tables that a job writes for itself, so that later steps reread them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocknet.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    This cuts the lineage in a way that survives the loss of executors, and it
    tells the planner the table's real size: a small one is then broadcast, a
    large one is shuffled.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
