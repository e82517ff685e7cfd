"""The open-order book over time: changes between snapshots and a current-state table.

Each snapshot is compared with its predecessor, shifted by one date, so every
pair of consecutive snapshots is compared in one distributed pass.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stocknet.functions.parsing import QUANTITY_TYPE, parse_locale_quantity
from stocknet.functions.rules import sum_quantity, zero_if_null
from stocknet.operators.cleaning import ORDER_ITEM_KEY
from stocknet.sources.sinks import read_if_exists

#: Order rows that one task compares.
ROWS_PER_TASK = 250_000

BOOK_SCHEMA = StructType([
    StructField("customer_order_number", StringType()), StructField("customer_order_position", StringType()),
    StructField("first_seen", DateType()), StructField("last_seen", DateType()),
    StructField("closed_on", DateType()), StructField("quantity", QUANTITY_TYPE)])


def item_quantities(open_orders: DataFrame) -> DataFrame:
    """Quantity per (snapshot, order item): parsed quantities summed, NULL as 0, repeats counted."""
    return (open_orders.groupBy("snapshot_date", *ORDER_ITEM_KEY)
            .agg(sum_quantity(parse_locale_quantity("orders_quantity")).alias("quantity")))


def order_book_changes(open_orders: DataFrame) -> DataFrame:
    """New, closed and re-quantified items of each snapshot against the previous one.

    Every order row counts once for its own date and once, as an old one, for
    the next, so one aggregation brings both sides together. All rows of an
    item meet in one task; the number of tasks follows that of the rows, so
    that the memory of each stays the same for larger books.
    """
    days = sorted(open_orders.where("snapshot_date IS NOT NULL").groupBy("snapshot_date").count().collect())
    n_tasks = sum(n for _, n in days) // ROWS_PER_TASK + 1
    following = F.lit(None).cast("date")
    if len(days) > 1:
        following = F.create_map(*[F.lit(day) for pair in zip(days, days[1:]) for day, _ in pair])[F.col("snapshot_date")]
    quantity, none = zero_if_null(parse_locale_quantity("orders_quantity")).cast(QUANTITY_TYPE), F.lit(None).cast(QUANTITY_TYPE)
    rows = (open_orders.select("snapshot_date", *ORDER_ITEM_KEY, quantity.alias("quantity"))
            .repartition(n_tasks, *ORDER_ITEM_KEY))
    sides = rows.select(*ORDER_ITEM_KEY, F.inline(F.array(
        F.struct(F.col("snapshot_date"), none.alias("old"), F.col("quantity").alias("new")),
        F.struct(following.alias("snapshot_date"), F.col("quantity").alias("old"), none.alias("new")))))
    both = (sides.where(F.col("snapshot_date") > F.lit(days[0][0] if days else None).cast("date")).groupBy("snapshot_date", *ORDER_ITEM_KEY)
            .agg(*[F.sum(side).cast(QUANTITY_TYPE).alias(f"{side}_quantity") for side in ("old", "new")]))
    change = (F.when(F.col("old_quantity").isNull(), F.lit("new"))
               .when(F.col("new_quantity").isNull(), F.lit("closed"))
               .when(F.col("old_quantity") != F.col("new_quantity"), F.lit("changed")))
    return (both.select("snapshot_date", *ORDER_ITEM_KEY, change.alias("change"), "old_quantity", "new_quantity")
            .where(F.col("change").isNotNull()))


def apply_snapshot(book: DataFrame | None, snapshot_items: DataFrame, snapshot_date) -> DataFrame:
    """Upsert one snapshot into the current book.

    Items in the snapshot are inserted or updated (reopened if closed); open
    items missing from it are closed on that date.
    """
    incoming = snapshot_items.select(*ORDER_ITEM_KEY, F.col("quantity").alias("_q"), F.lit(True).alias("_in"))
    if book is None:
        return incoming.select(*ORDER_ITEM_KEY, F.lit(snapshot_date).alias("first_seen"),
                               F.lit(snapshot_date).alias("last_seen"),
                               F.lit(None).cast(DateType()).alias("closed_on"), F.col("_q").alias("quantity"))
    merged = book.join(incoming, ORDER_ITEM_KEY, "full")
    seen = F.col("_in").isNotNull()
    return merged.select(
        *ORDER_ITEM_KEY,
        F.coalesce(F.col("first_seen"), F.lit(snapshot_date)).alias("first_seen"),
        F.when(seen, F.lit(snapshot_date)).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(seen, F.lit(None).cast(DateType()))
         .when(F.col("closed_on").isNull(), F.lit(snapshot_date))
         .otherwise(F.col("closed_on")).alias("closed_on"),
        F.when(seen, F.col("_q")).otherwise(F.col("quantity")).cast(QUANTITY_TYPE).alias("quantity"))


_APPLIED_SCHEMA = StructType([StructField("snapshot_date", DateType()), StructField("version", StringType()),
                              StructField("previous", StringType())])


def applied_chain(log: list[tuple[date, str, str | None]], given: list[date]) -> tuple[str | None, list[date]]:
    """The newest version of the book that needs no rework, and the dates still to apply.

    Every version names the one that it was made from. A snapshot that arrives
    late breaks the chain at its date, so it and all later ones are applied again.
    """
    made = {(day, previous): version for day, version, previous in log}
    days, current = sorted({day for day, _, _ in log} | set(given)), None
    for i, day in enumerate(days):
        if (day, current) not in made:
            return current, days[i:]
        current = made[day, current]
    return current, []


def merge_order_book(spark: SparkSession, open_orders: DataFrame, book_path: str,
                     stop_after: int | None = None) -> DataFrame:
    """Apply every snapshot not yet applied, oldest first, to the book stored at ``book_path``.

    Each applied snapshot writes a new version folder of the book and then
    records it in ``_applied`` with the version that it was made from.
    Re-applying an applied snapshot is skipped, and after a stop the next call
    resumes at the first unapplied one. A snapshot older than the last applied
    one is put in at its date; the later ones must be in ``open_orders`` again,
    or the call raises before it writes. Each step reads the previous version
    from storage, so lineage never grows with the number of dates.
    """
    log = read_if_exists(spark, f"{book_path}/_applied", _APPLIED_SCHEMA)
    given = [r["snapshot_date"] for r in open_orders.select("snapshot_date").distinct().collect()]
    current, pending = applied_chain([] if log is None else [tuple(r) for r in log.collect()], given)
    if absent := sorted(set(pending) - set(given)):
        raise ValueError(f"snapshots {absent} follow a late one and must be supplied again")
    quantities = item_quantities(open_orders)
    for day in pending[:stop_after]:
        book = None if current is None else spark.read.schema(BOOK_SCHEMA).parquet(f"{book_path}/{current}")
        version = f"v{day.isoformat()}-{uuid.uuid4().hex[:8]}"
        apply_snapshot(book, quantities.where(F.col("snapshot_date") == F.lit(day)), day).write.parquet(f"{book_path}/{version}")
        (spark.createDataFrame([(day, version, current)], _APPLIED_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{book_path}/_applied"))
        current = version
    if current is None:
        return spark.createDataFrame([], BOOK_SCHEMA)
    return spark.read.schema(BOOK_SCHEMA).parquet(f"{book_path}/{current}")
