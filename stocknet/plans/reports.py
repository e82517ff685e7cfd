"""Planner reports built on the prepared inputs and the netted positions.

Top-k lists use ``row_number() <= k`` over a per-line window, which Spark
turns into a per-partition group limit before the shuffle, so only k rows
per line and task travel. Approximate counts and quantiles use mergeable
sketches (the DataSketches HLL sketch and Spark's quantile summary), which
combine map-side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocknet.functions.calendar import nth_working_day_after
from stocknet.functions.parsing import QUANTITY_TYPE, parse_locale_quantity
from stocknet.functions.rules import shortage, sum_quantity, zero_if_null
from stocknet.operators.netting import POSITION_KEY

SPECIAL_KEY = ["mat_number", "customer_order_number", "customer_order_position"]


def plant_supply_balance(line_orders: DataFrame, stock: DataFrame, transit: DataFrame) -> DataFrame:
    """Per (department, material, plant): line demand against free stock and free transit.

    Demand counts each prepared row once per department even when it belongs
    to several of its lines.
    """
    demand = (line_orders.select("department", "src_row", "mat_number", "delivery_plant", "orders_quantity")
              .dropDuplicates(["department", "src_row"])
              .groupBy("department", "mat_number", F.col("delivery_plant").alias("plant"))
              .agg(sum_quantity(F.col("orders_quantity")).alias("demand")))
    free_stock = (stock.where(F.col("customer_order_number").isNull())
                  .select("department", "mat_number", F.col("delivery_plant").alias("plant"),
                          F.col("stock_quantity").alias("free_stock")))
    free_transit = (transit.where(F.col("customer_order_number").isNull())
                    .select("department", "mat_number", "plant", F.col("transit_quantity").alias("free_transit")))
    keys = ["department", "mat_number", "plant"]
    joined = demand.join(free_stock, keys, "full").join(free_transit, keys, "full")
    return joined.select(
        *keys, *[zero_if_null(F.col(c)).alias(c) for c in ("demand", "free_stock", "free_transit")],
        (zero_if_null(F.col("demand")) - zero_if_null(F.col("free_stock"))
         - zero_if_null(F.col("free_transit"))).cast(QUANTITY_TYPE).alias("net"))


def idle_free_stock(positions: DataFrame, safety: DataFrame, line_rules: DataFrame, stock: DataFrame,
                    transit: DataFrame) -> DataFrame:
    """Free stock and free transit that the netting of its department uses nowhere.

    Free stock counts toward a general position at its (material, plant);
    free transit only toward one that has a safety row. Supply without such a
    position lowers no shortage.
    """
    pools = (positions.where(F.col("customer_order_position").isNull())
             .select("department", "mat_number", F.col("delivery_plant").alias("plant")).distinct())
    with_safety = (safety.join(line_rules.select("line", "department"), "line")
                   .select("department", "mat_number", "plant").distinct())
    free_stock = (stock.where(F.col("customer_order_number").isNull())
                  .select("department", F.lit("stock").alias("source"), "mat_number",
                          F.col("delivery_plant").alias("plant"), F.col("stock_quantity").alias("quantity"))
                  .join(pools, ["department", "mat_number", "plant"], "left_anti"))
    free_transit = (transit.where(F.col("customer_order_number").isNull())
                    .select("department", F.lit("transit").alias("source"), "mat_number", "plant",
                            F.col("transit_quantity").alias("quantity"))
                    .join(with_safety, ["department", "mat_number", "plant"], "left_anti"))
    return free_stock.unionByName(free_transit).where(F.col("quantity") != 0)


def multi_line_materials(line_orders: DataFrame) -> DataFrame:
    """Materials whose demand falls into two or more lines (the list is bounded by the line count)."""
    return (line_orders.select("mat_number", "line").distinct()
            .groupBy("mat_number")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("line")).alias("lines"))
            .where(F.col("n_lines") >= 2))


def orphan_supply(positions: DataFrame, stock: DataFrame, transit: DataFrame) -> DataFrame:
    """Bound stock and transit that no special position of its department picks up."""
    special = (positions.where(F.col("customer_order_position").isNotNull())
               .select("department", *SPECIAL_KEY).distinct())
    bound_stock = (stock.where(F.col("customer_order_number").isNotNull())
                   .select("department", F.lit("stock").alias("source"), *SPECIAL_KEY,
                           F.col("stock_quantity").alias("quantity")))
    bound_transit = (transit.where(F.col("customer_order_number").isNotNull())
                     .select("department", F.lit("transit").alias("source"), *SPECIAL_KEY,
                             F.col("transit_quantity").alias("quantity")))
    return (bound_stock.unionByName(bound_transit)
            .join(special, ["department", *SPECIAL_KEY], "left_anti")
            .groupBy("department", "source", *SPECIAL_KEY)
            .agg(F.sum("quantity").cast(QUANTITY_TYPE).alias("quantity")))


def receiver_demand(prepared: DataFrame) -> DataFrame:
    """Open demand per receiver with its share of the total.

    The total is a scalar subquery: Spark computes it as one small job and
    inlines the value, with no global window or cross join.
    """
    per_receiver = (prepared.where(F.col("receiver").isNotNull())
                    .groupBy("receiver")
                    .agg(sum_quantity(F.col("orders_quantity")).alias("orders_quantity"),
                         F.count_distinct("customer_order_number").alias("n_orders")))
    total = per_receiver.select(F.sum("orders_quantity").cast("double"))
    return per_receiver.withColumn("share", F.try_divide(F.col("orders_quantity").cast("double"), total.scalar()))


def top_shortage_materials(positions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` positions per line with the largest shortage without safety stock."""
    w = Window.partitionBy("line").orderBy(F.col("to_be_produced_gr_c").desc(), "mat_number",
                                            "delivery_plant", "customer_order_number")
    return (positions.where(F.col("to_be_produced_gr_c") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("line", "rank", "mat_number", "delivery_plant", "customer_order_number",
                    "to_be_produced_gr_c"))


def overdue_orders(prepared: DataFrame, as_of: date) -> DataFrame:
    """Prepared rows whose dispatch date is before the run date, with days overdue."""
    return (prepared.where(F.col("dispatch_date") < F.lit(as_of))
            .select("src_row", "customer_order_number", "customer_order_position", "mat_number", "dispatch_date",
                    F.datediff(F.lit(as_of), F.col("dispatch_date")).alias("days_overdue")))


def dispatch_load_by_day(prepared: DataFrame) -> DataFrame:
    """Quantity and rows each production site must dispatch per day."""
    return (prepared.where(F.col("dispatch_date").isNotNull())
            .groupBy("production_site", "dispatch_date")
            .agg(sum_quantity(F.col("orders_quantity")).alias("orders_quantity"),
                 F.count(F.lit(1)).alias("n_rows")))


def position_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """New, gone and changed positions between two runs (NULL keys compare equal)."""
    o = old.select(*POSITION_KEY, F.col("to_be_produced_gr_c").alias("old_gr_c"), F.lit(True).alias("_o"))
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in POSITION_KEY],
                   F.col("to_be_produced_gr_c").alias("new_gr_c"), F.lit(True).alias("_n"))
    cond = None
    for c in POSITION_KEY:
        eq = F.col(c).eqNullSafe(F.col(f"_n_{c}"))
        cond = eq if cond is None else cond & eq
    joined = o.join(n, cond, "full")
    change = (F.when(F.col("_o").isNull(), F.lit("new"))
               .when(F.col("_n").isNull(), F.lit("gone"))
               .when(F.col("old_gr_c") != F.col("new_gr_c"), F.lit("changed")))
    return (joined.select(*[F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in POSITION_KEY],
                          change.alias("change"), "old_gr_c", "new_gr_c")
            .where(F.col("change").isNotNull()))


def explain_kpi_changes(positions: DataFrame, line_rules: DataFrame, dates: list[date]) -> DataFrame:
    """Why each line's shortage without safety stock moved from one of ``dates`` to the next.

    ``positions`` carry their ``run_date``. Each counts once for its own date
    and once, as the old one, for the next, so one aggregation brings both
    sides together. For positions on both dates, demand, stock and transit go
    from old to new values in that order, and each step's effect is summed; the
    parts add up to the line's change.
    """
    amounts = ["orders_quantity", "stock_quantity", "transit_quantity"]
    following = F.map_from_arrays(F.array(*map(F.lit, dates[:-1])), F.array(*map(F.lit, dates[1:]))) if len(
        dates) > 1 else F.lit(None).cast("map<date,date>")
    side = lambda day, new: F.struct(day.alias("run_date"), *[
        (F.col(c) if own else F.lit(None).cast(QUANTITY_TYPE)).alias(f"{name}_{c}")
        for name, own in (("old", not new), ("new", new)) for c in amounts])
    special = F.col("customer_order_position").isNotNull()
    place = ["line", "mat_number", "delivery_plant", "_number", "customer_order_position"]
    sides = (positions.withColumn("_number", F.when(special, F.col("customer_order_number")))
             .select(*place, F.inline(F.array(side(F.col("run_date"), True), side(following[F.col("run_date")], False)))))
    both = (sides.where(F.col("run_date") > F.lit(dates[0] if dates else None).cast("date")).groupBy("run_date", *place)
            .agg(*[F.max(f"{name}_{c}").alias(f"{name}_{c}") for name in ("old", "new") for c in amounts]))
    short = lambda demand, stock, transit: shortage(*[F.col(f"{x}_{c}") for x, c in zip((demand, stock, transit), amounts)])
    is_new, is_gone = F.col("old_orders_quantity").isNull(), F.col("new_orders_quantity").isNull()
    steps = [short("old", "old", "old"), short("new", "old", "old"), short("new", "new", "old"), short("new", "new", "new")]
    kept = lambda k: F.when(~is_new & ~is_gone, steps[k + 1] - steps[k])
    parts = {"previous_gr_c": F.when(~is_new, steps[0]), "from_new": F.when(is_new, steps[3]), "from_gone": F.when(is_gone, -steps[0]),
             "from_demand": kept(0), "from_stock": kept(1), "from_transit": kept(2), "gr_c": F.when(~is_gone, steps[3])}
    sums = both.groupBy("run_date", "line").agg(*[F.sum(value).alias(name) for name, value in parts.items()])
    runs = line_rules.select("line", F.explode(F.array(*map(F.lit, dates[1:])).cast("array<date>")).alias("run_date"))
    return (sums.join(runs, ["run_date", "line"], "right")
            .select("run_date", "line", *[zero_if_null(F.col(name)).cast(QUANTITY_TYPE).alias(name) for name in parts]))


def kpis_by_horizon(positions: DataFrame, line_rules: DataFrame, as_of: date, horizons) -> DataFrame:
    """Shortage KPI without safety stock for every horizon, one row per (line, h).

    ``positions`` must carry ``to_be_produced_gr_c_<h>_days`` for each horizon;
    all horizons are summed in one aggregation and then unpivoted. A line
    without positions reports zeros.
    """
    sums = positions.groupBy("line").agg(
        *[F.sum(f"to_be_produced_gr_c_{h}_days").alias(f"h{h}") for h in horizons])
    sums = sums.join(line_rules.select("line"), "line", "right")
    stacked = sums.select("line", F.explode(F.array(*[
        F.struct(F.lit(h).alias("h"), nth_working_day_after(F.lit(as_of), h).alias("cutoff"),
                 F.coalesce(F.col(f"h{h}"), F.lit(0)).cast("bigint").alias("orders_level_gr_c_h"))
        for h in horizons])).alias("_k"))
    return stacked.select("line", "_k.h", "_k.cutoff", "_k.orders_level_gr_c_h")


def kpi_trend(history: DataFrame) -> DataFrame:
    """Day-over-day change of each line's KPIs (one short series per line)."""
    w = Window.partitionBy("line").orderBy("run_date")
    return history.select(
        "run_date", "line", "orders_level_all", "orders_level_gr_c",
        (F.col("orders_level_all") - F.lag("orders_level_all").over(w)).alias("delta_all"),
        (F.col("orders_level_gr_c") - F.lag("orders_level_gr_c").over(w)).alias("delta_gr_c"))


def approx_distinct_orders(open_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per (snapshot, material) with a mergeable HLL sketch.

    The DataSketches HLL sketch counts small groups exactly (it keeps a list of
    hash coupons until the group grows) and switches to a dense sketch with
    about 0.8% standard error (``lg_config_k`` 14) for large ones, so small
    materials are not thrown off by register collisions and hot materials
    cost a fixed-size sketch per task.
    """
    sketch = F.hll_sketch_agg("customer_order_number", lg_config_k)
    return (open_orders.where(F.col("mat_number").isNotNull())
            .groupBy("snapshot_date", "mat_number")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_orders_estimate")))


def approx_lead_time_quantiles(prepared: DataFrame, as_of: date, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of days until dispatch per production site."""
    lead = F.datediff(F.col("dispatch_date"), F.lit(as_of))
    q = F.percentile_approx(lead, [0.5, 0.9], accuracy)
    return (prepared.where(F.col("dispatch_date").isNotNull())
            .groupBy("production_site").agg(q.alias("_q"))
            .select("production_site", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def daily_open_demand(open_orders: DataFrame) -> DataFrame:
    """Open demand and row count per (snapshot, material), NULL material excluded."""
    return (open_orders.where(F.col("mat_number").isNotNull())
            .groupBy("snapshot_date", "mat_number")
            .agg(sum_quantity(parse_locale_quantity("orders_quantity")).alias("orders_quantity"),
                 F.count(F.lit(1)).alias("n_rows")))


def demand_forecast(daily_demand: DataFrame, steps: int = 3) -> DataFrame:
    """Linear-trend forecast of each material's open demand for the ``steps`` weekdays after the last snapshot.

    ``daily_demand`` has one row per (snapshot_date, mat_number) with
    ``orders_quantity``; a material has no demand on snapshots that lack it. A
    least-squares line over the days is fitted per material from two sums of
    its own and the snapshots' common ones. Forecasts are clamped at 0; with a
    single snapshot demand is carried flat. ``n_points`` counts the days with
    demand.
    """
    day = F.datediff(F.col("snapshot_date"), F.lit("2000-01-03").cast("date")).cast("double")
    dates = daily_demand.select("snapshot_date").distinct()
    n, mean, spread, last = dates.agg(F.count("*"), F.avg(day), F.var_pop(day), F.max("snapshot_date")).first()
    n, mean = n or 1, mean or 0.0  # no snapshots, no rows
    y = F.col("orders_quantity").cast("double")
    fit = (daily_demand.groupBy("mat_number")
           .agg(F.count(F.lit(1)).alias("n_points"), (F.sum(y) / n).alias("level"),
                (F.sum(y * (day - F.lit(mean))) / n).alias("covariance")))
    slope = F.col("covariance") / spread if spread else F.lit(0.0)
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    # The step-th weekday after the last snapshot (steps is a small Python int).
    by_step = [F.when(F.col("step") == s, nth_working_day_after(F.lit(last), s)) for s in range(1, steps + 1)]
    ahead = ahead.withColumn("forecast_date", F.coalesce(*by_step))
    to = F.datediff(F.col("forecast_date"), F.lit("2000-01-03").cast("date")).cast("double")
    return ahead.select("mat_number", "step", "forecast_date", "n_points",
                        F.greatest(F.lit(0.0), F.col("level") + slope * (to - F.lit(mean))).alias("forecast_quantity"))
