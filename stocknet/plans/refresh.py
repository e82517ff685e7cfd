"""Netted positions kept current from snapshot to snapshot, with their full history.

New snapshots are compared, each with the one before it, in one pass over their
rows. Only order items whose demand, transit or stock differ are netted, and what
general pools gain and lose by them is added to the pools' last known sums. Then
the snapshots are applied one at a time. The stored table is a log: each date adds
the positions that changed on it and touches no other row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocknet.functions.parsing import QUANTITY_TYPE
from stocknet.functions.rules import GENERAL_CLASS, GENERAL_STOCK_POSITION, GROUPED_ORDERS, shortage, zero_if_null
from stocknet.operators.cleaning import ORDER_ITEM_KEY
from stocknet.operators.demand import copies_by_date, demand_by_date, resolved_orders, schedule_resolved
from stocknet.operators.lines import filter_line_orders
from stocknet.operators.netting import supplied_items
from stocknet.operators.schedule import UnroutableOrdersError
from stocknet.operators.supply import prepare_safety_stock, prepare_stock, prepare_transit
from stocknet.plans.daily_run import dated, snapshot_dates
from stocknet.session import stored
from stocknet.sources.tables import PlanningTables
from stocknet.sources.versions import VersionedTable

POOL = ["department", "line", "mat_number", "delivery_plant"]
FREE_KEY = ["department", "mat_number", "delivery_plant"]
QUANTITIES = ["orders_quantity", "safety_stock", "transit_quantity", "stock_quantity"]
#: What is known of a position: whether it exists, its order label and quantities; of pools also how they came about.
SHOWN = ["present", "label", *QUANTITIES]
STATE = [*SHOWN, "n_items", "own_transit"]
#: Columns of the order export that a position or its route check depends on.
ORDER_CONTENT = ["mat_number", "mat_description", "mrp_controller", "orders_quantity", "dispatch_date_original"]
LOG_SCHEMA = (", ".join(f"{c} string" for c in [*POOL, *ORDER_ITEM_KEY]) + ", present boolean, label string, "
              + ", ".join(f"{c} decimal(18,3)" for c in QUANTITIES)
              + ", n_items long, own_transit decimal(18,3), shows boolean, applied date")
COUNTS_SCHEMA = "n_recomputed long, n_changed long, applied date"


def _log(tables: PlanningTables, path: str) -> VersionedTable:
    return VersionedTable(tables.spark, f"{path}/positions", ("applied",))


def _counts(tables: PlanningTables, path: str) -> VersionedTable:
    return VersionedTable(tables.spark, f"{path}/refreshes", ("applied",))


def _rows(table: VersionedTable, schema: str) -> DataFrame:
    empty = table.spark.createDataFrame([], schema)
    found = table.read(empty.schema)
    return empty if found is None else found


def refreshes(tables: PlanningTables, path: str) -> DataFrame:
    """Applied dates with how many positions were recomputed and how many of them changed."""
    return _rows(_counts(tables, path), COUNTS_SCHEMA)


def _differ(old: str, new: str, columns: list[str]) -> Column:
    """Whether two structs differ in any of ``columns``; nulls compare equal."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(old)[c].eqNullSafe(F.col(new)[c])
    return ~same


@dataclass(frozen=True)
class SnapshotChanges:
    """What several snapshots change, each against the one before it, with the date as ``run_date``.

    ``items`` are the order items whose demand or bound supply differs,
    ``positions`` those that these items and free supply touch. Both have what
    held before in ``old`` and what holds from the date on in ``new``.
    """

    items: DataFrame
    positions: DataFrame


def _quantity_by_date(supply: DataFrame, keys: list[str], quantity: str, dates: list[date]) -> DataFrame:
    """Supply with one row for each of ``keys``, whose ``quantity`` has one value for each date."""
    on = [F.sum(F.when(F.col("run_date") == F.lit(d), F.col(quantity)).otherwise(0)).cast(QUANTITY_TYPE) for d in dates]
    return supply.groupBy(*keys).agg(F.array(*on).alias(quantity))


def _steps(rows: DataFrame, columns: dict[str, str], dates: list[date]) -> DataFrame:
    """One row for each date: ``columns`` have one value for each date, ``old`` and ``new`` those of the date before and of it."""
    value = lambda at: F.struct(*[F.get(source, at).alias(c) for c, source in columns.items()])
    kept = [c for c in rows.columns if c not in columns.values()]
    steps = rows.select("*", F.posexplode(F.array(*map(F.lit, dates))).alias("_at", "run_date"))
    return steps.select("run_date", *kept, value(F.col("_at") - 1).alias("old"), value(F.col("_at")).alias("new"))


def snapshot_changes(tables: PlanningTables, log: DataFrame, days: list[date], before: date | None) -> SnapshotChanges:
    """What each of ``days`` changes, the first of them against ``before``; on the first date of all everything is new.

    All exports are read once. An order row that stays the same over several
    dates is resolved once.
    """
    rules, by = tables.line_rules, ("run_date",)
    dates = days if before is None else [before, *days]
    departments = rules.select("department").distinct()
    transit = stored(_quantity_by_date(
        prepare_transit(dated(tables.transit, dates).join(departments, "department", "left_semi"), tables.po_links, by),
        ["department", "mat_number", "plant", *ORDER_ITEM_KEY], "transit_quantity", dates), "transit")
    stock = stored(_quantity_by_date(prepare_stock(dated(tables.stock, dates), rules, by), [*FREE_KEY, *ORDER_ITEM_KEY], "stock_quantity", dates), "stock")

    orders = copies_by_date(dated(tables.open_orders, dates), ORDER_CONTENT, dates).withColumn("receiver", F.lit(None).cast("string"))
    resolved = resolved_orders(orders, tables.order_items, tables.site_map, dealt=True)
    line_orders = filter_line_orders(schedule_resolved(resolved, tables.route_legs, by=("copies",), flag="_stuck"), rules, keep="_stuck")
    demand = demand_by_date(line_orders.withColumn("_special", F.col("special_stock_indicator") != GENERAL_CLASS), len(dates),
                            ("department", "line", "_special", "_stuck"))
    items = _steps(supplied_items(demand, transit, stock),
                   {"orders_quantity": "orders_quantity", "transit_quantity": "_item_transit", "stock_quantity": "_item_stock"}, dates)
    exists = F.col("old.orders_quantity").isNotNull() | F.col("new.orders_quantity").isNotNull()
    later = F.col("run_date") >= F.lit(days[0])
    changed = stored(items.where(later & exists & _differ("old", "new", ["orders_quantity", "transit_quantity", "stock_quantity"])), "changed-items", by)

    free = [df.where(F.col("customer_order_number").isNull()).withColumnRenamed("plant", "delivery_plant").drop(*ORDER_ITEM_KEY) for df in (transit, stock)]
    supply = stored(_steps(free[0].join(free[1], FREE_KEY, "full"), {c: c for c in ("transit_quantity", "stock_quantity")}, dates), "free-supply")
    safety = stored(prepare_safety_stock(tables.safety_stock, tables.kanban, rules).join(rules.select("line", "department"), "line")
                    .select(*POOL[:3], F.col("plant").alias("delivery_plant"), F.col("safety_stock").alias("_safety"), F.lit(True).alias("_has_safety")), "safety")
    pools = _general_positions(changed, _known_sums(log, safety, days[0], before), safety, supply, later)
    return SnapshotChanges(changed, stored(pools.unionByName(_special_positions(changed)), "recomputed-positions", by))


def _special_positions(items: DataFrame) -> DataFrame:
    """Changed positions of special order items, as (key, old, new)."""
    def side(of: str) -> Column:
        present = F.col(of).orders_quantity.isNotNull()
        quantity = {c: F.when(present, zero_if_null(F.col(of)[c])).alias(c) for c in QUANTITIES if c != "safety_stock"}
        quantity["safety_stock"] = F.when(present, F.lit(0).cast(QUANTITY_TYPE)).alias("safety_stock")
        return F.struct(present.alias("present"), F.col("customer_order_number").alias("label"), *[quantity[c] for c in QUANTITIES],
                        F.lit(None).cast("long").alias("n_items"), F.lit(None).cast(QUANTITY_TYPE).alias("own_transit")).alias(of)
    return items.where("_special").select("run_date", *POOL, *ORDER_ITEM_KEY, side("old"), side("new"))


def _known_sums(log: DataFrame, safety: DataFrame, day: date, before: date | None) -> DataFrame:
    """Last known sums of all general pools; on the first date of all, those with safety stock have none yet."""
    if before is None:
        none = {"_quantity": QUANTITY_TYPE, "_transit": QUANTITY_TYPE, "_items": "long"}
        return safety.select(F.lit(day).alias("run_date"), *POOL, *[F.lit(0).cast(kind).alias(c) for c, kind in none.items()])
    last = (log.where(F.col("customer_order_number").isNull() & (F.col("applied") < F.lit(day)))
            .groupBy(*POOL).agg(F.max_by(F.struct("orders_quantity", "own_transit", "n_items"), "applied").alias("_last")))
    return last.select(F.lit(before).alias("run_date"), *POOL, F.col("_last.orders_quantity").alias("_quantity"),
                       F.col("_last.own_transit").alias("_transit"), F.col("_last.n_items").alias("_items"))


def _general_positions(items: DataFrame, known: DataFrame, safety: DataFrame, free: DataFrame, later: Column) -> DataFrame:
    """Pools that changed items or free supply touch, as (run_date, key, old, new), from their ``known`` sums on."""
    sums = ("_quantity", "_transit", "_items")
    gained = known.unionByName(_gained_by_pools(items))
    moved = free.where(later & _differ("old", "new", ["transit_quantity", "stock_quantity"])).select("run_date", *FREE_KEY)
    touched = moved.join(gained.select(*POOL).distinct(), FREE_KEY).select("run_date", *POOL, *[F.lit(0).alias(c) for c in sums])
    to_date = Window.partitionBy(*POOL).orderBy("run_date")
    total = lambda c: F.sum(c).over(to_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (gained.unionByName(touched).groupBy("run_date", *POOL).agg(*[F.sum(c).alias(c) for c in sums])
            .join(free.select("run_date", *FREE_KEY, F.col("new").alias("_free")), ["run_date", *FREE_KEY], "left").join(safety, POOL, "left")
            .withColumns({c: total(c) for c in sums}))
    n, own, has_safety = F.col("_items"), F.col("_transit").cast(QUANTITY_TYPE), F.col("_has_safety").isNotNull()
    new = F.struct(
        ((n > 0) | has_safety).alias("present"), F.when(n > 0, GROUPED_ORDERS).otherwise(GENERAL_STOCK_POSITION).alias("label"),
        F.col("_quantity").cast(QUANTITY_TYPE).alias("orders_quantity"), zero_if_null(F.col("_safety")).alias("safety_stock"),
        (own + F.when(has_safety, zero_if_null(F.col("_free.transit_quantity"))).otherwise(0)).cast(QUANTITY_TYPE).alias("transit_quantity"),
        zero_if_null(F.col("_free.stock_quantity")).alias("stock_quantity"), n.alias("n_items"), own.alias("own_transit"))
    return (rows.withColumn("new", new).withColumn("old", F.lag("new").over(to_date)).where(later & (F.col("new.present") | F.col("old.present")))
            .select("run_date", *POOL, *[F.lit(None).cast("string").alias(c) for c in ORDER_ITEM_KEY], "old", "new"))


def _gained_by_pools(items: DataFrame) -> DataFrame:
    """What general pools gain, or lose, on each date by their changed order items."""
    present = lambda of: F.col(of).orders_quantity.isNotNull()
    more = lambda c: F.sum(F.when(present("new"), zero_if_null(F.col("new")[c])).otherwise(0) - F.when(present("old"), zero_if_null(F.col("old")[c])).otherwise(0))
    return (items.where("NOT _special").groupBy("run_date", *POOL)
            .agg(more("orders_quantity").alias("_quantity"), more("transit_quantity").alias("_transit"),
                 F.sum(present("new").cast("int") - present("old").cast("int")).alias("_items")))


def _check_routes(tables: PlanningTables, items: DataFrame, day: date) -> None:
    """Raise if an order that is new or changed on ``day`` cannot be back-scheduled."""
    if not items.where((F.col("run_date") == F.lit(day)) & F.col("_stuck") & F.col("new.orders_quantity").isNotNull()).isEmpty():
        resolved = resolved_orders(dated(tables.open_orders, [day]), tables.order_items, tables.site_map)
        schedule_resolved(resolved, tables.route_legs, validate=True)
        raise UnroutableOrdersError(f"orders of {day} cannot be back-scheduled")


def apply_snapshot(tables: PlanningTables, path: str, day: date, before: date | None, changes: SnapshotChanges | None = None) -> None:
    """Bring the positions stored at ``path`` from one snapshot to the next.

    The changes appear in one step, then the date's counts, which mark it as
    applied. Applying a date again replaces what it wrote. ``changes`` may carry
    the :func:`snapshot_changes` of several dates, this one among them.
    """
    changes = changes or snapshot_changes(tables, _rows(_log(tables, path), LOG_SCHEMA), [day], before)
    _check_routes(tables, changes.items, day)
    recomputed = changes.positions.where(F.col("run_date") == F.lit(day))
    known = F.coalesce(F.col("old.present"), F.lit(False))
    shows = (known | F.col("new.present")) & ((known != F.col("new.present")) | _differ("old", "new", SHOWN))
    rows = recomputed.withColumn("shows", shows)
    changed = rows.where(F.col("shows") | _differ("old", "new", STATE))
    _log(tables, path).replace(changed.select(*POOL, *ORDER_ITEM_KEY, "new.*", "shows", F.lit(day).alias("applied")))
    _counts(tables, path).replace(rows.agg(F.count("*").alias("n_recomputed"), F.count_if("shows").alias("n_changed")).withColumn("applied", F.lit(day)))


def refresh_positions(tables: PlanningTables, path: str, stop_after: int | None = None, together: int = 31) -> list[date]:
    """Apply every snapshot that ``path`` has not seen, oldest first; returns those dates.

    Up to ``together`` snapshots are compared in one plan, then applied one at a time.
    A snapshot that cannot be netted changes nothing and raises. Snapshots
    older than the last applied one are left out. Tables without a date, such
    as order items and line rules, must stay as they were since the first
    date: after a change of those, start a new table.
    """
    dates = snapshot_dates(tables)
    last = refreshes(tables, path).agg(F.max("applied")).first()[0]
    pending = [d for d in dates if last is None or d > last][:stop_after]
    for at in range(0, len(pending), together):
        days = pending[at:at + together]
        changes = snapshot_changes(tables, _rows(_log(tables, path), LOG_SCHEMA), days, last)
        for day in days:
            apply_snapshot(tables, path, day, last, changes)
            last = day
    return pending


def position_versions(tables: PlanningTables, path: str) -> DataFrame:
    """Every version of every position, with the dates from and until which it held.

    ``valid_to`` is null for versions that the last applied snapshot still has.
    """
    key = [*POOL, *ORDER_ITEM_KEY]
    history = _rows(_log(tables, path), LOG_SCHEMA).where("shows")
    until = F.lead("applied").over(Window.partitionBy(*key).orderBy("applied"))
    demand, supply = F.col("orders_quantity"), (F.col("stock_quantity"), F.col("transit_quantity"))
    return (history.withColumn("valid_to", until).where("present")
            .select("department", "line", "mat_number", "delivery_plant", F.col("label").alias("customer_order_number"), "customer_order_position",
                    F.col("applied").alias("valid_from"), "valid_to", *QUANTITIES,
                    shortage(demand, *supply, plus=F.col("safety_stock")).alias("to_be_produced_all"), shortage(demand, *supply).alias("to_be_produced_gr_c")))
