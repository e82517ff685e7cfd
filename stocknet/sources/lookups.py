"""Lookup tables stored by order item, so that joins with the order book leave them where they are.

Items, requirement classes and purchase links change little from day to day, while every day's orders meet them.
Stored once in buckets of the order item, a table is joined bucket by bucket: only the orders move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocknet.operators.cleaning import ORDER_ITEM_KEY
from stocknet.session import fresh_folder


def store_by_order(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Write ``rows`` into ``buckets`` buckets by order item, and let the view ``name`` show them from now on.

    Every call writes a new table; the view moves to it in one statement, so a
    reader sees the old rows or the new ones, whole. Later sessions that share
    the catalog read ``spark.table(name)``. Choose ``buckets`` so that one fits
    into a task's memory, and join with orders dealt into as many partitions.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, name)
    table = folder.rsplit("/", 1)[-1].replace("-", "_")
    (rows.repartition(buckets, *ORDER_ITEM_KEY).write.format("parquet").option("path", folder)
     .bucketBy(buckets, *ORDER_ITEM_KEY).sortBy(*ORDER_ITEM_KEY).saveAsTable(table))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(table)
