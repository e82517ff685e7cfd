"""Reading the planning tables: whole tables, one dated snapshot, or a remote-style slice."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: Rows to skip beyond which a page is searched for by counting, and ranges of keys counted at a time.
DEEP_PAGE, KEY_RANGES = 100_000, 1_000

# Tables of one planning data set, each stored as ``<root>/<name>.parquet``.
TABLE_NAMES = (
    "open_orders", "order_items", "requirements", "safety_stock", "kanban", "transit",
    "po_links", "stock", "stock_receipts", "raw_records", "site_map", "route_legs", "line_rules",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class PlanningTables:
    """Lazy handles on the tables of one data set; nothing is read until an action.

    Each table's DataFrame is created once per instance, so its files are
    listed once however many steps of a run use it.
    """

    spark: SparkSession
    root: str
    _frames: dict = field(default_factory=dict, compare=False, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def scan_snapshot(df: DataFrame, as_of: date) -> DataFrame:
    """Rows of one daily export. The equality reaches the Parquet reader as a
    pushed filter, and on date-partitioned storage it prunes whole folders."""
    return df.where(F.col("snapshot_date") == F.lit(as_of))


def _key_at(df: DataFrame, key: str, place: int, low: int, high: int) -> tuple[int, int]:
    """Key of the row with ``place`` rows before it, and the number of rows with smaller keys.

    Every pass counts the rows in equal ranges of the keys ``low`` to ``high``
    and goes on in the range that holds the row, until that is a single key.
    """
    before = 0
    while low < high:
        width = (high - low) // KEY_RANGES + 1
        counts = (df.where(F.col(key).between(low, high))
                  .groupBy(F.floor((F.col(key).cast("decimal(20,0)") - F.lit(low)) / width).cast("long").alias("nth"))
                  .agg(F.count("*").alias("n")).collect())
        for r in sorted(counts):
            if before + r["n"] > place:
                low, high = low + r["nth"] * width, min(high, low + (r["nth"] + 1) * width - 1)
                break
            before += r["n"]
    return low, before


def _near_page(df: DataFrame, key: str, skip: int, limit: int) -> tuple[DataFrame, int]:
    """The rows from the page's first key to its last, and how many of them to skip still; rows without a key come first."""
    total, n, low, high = df.agg(F.count("*"), F.count(key), F.min(key), F.max(key)).first()
    place = skip - (total - n)
    if skip >= total or place < 0:
        return df, skip
    first, before = _key_at(df, key, place, low, high)
    df, place = df.where(F.col(key) >= first), place - before
    if limit and skip + limit < total:
        df = df.where(F.col(key) <= _key_at(df, key, place + limit - 1, first, high)[0])
    return df, place


def scan_table_slice(df: DataFrame, fields: list[str], where: Column | str | None = None,
                     skip: int = 0, limit: int = 0, order_by: str = "src_row") -> DataFrame:
    """Chosen fields of the rows meeting ``where``, in load order, after skipping
    ``skip`` rows and keeping at most ``limit`` (0 keeps all).

    Sorting happens only when paging is asked for; a top-k sort is used when a
    limit is set, so no full ordering of the table is materialised. A page deep
    in the table is first found by counting keys, where these are whole
    numbers; then only its own rows are read and sorted.
    """
    out = df if where is None else df.where(where)
    if skip > DEEP_PAGE and isinstance(df.schema[order_by].dataType, IntegralType):
        out, skip = _near_page(out, order_by, skip, limit)
    if skip or limit:
        out = out.orderBy(order_by)
        if skip:
            out = out.offset(skip)
        if limit:
            out = out.limit(limit)
    return out.select(order_by, *fields)
