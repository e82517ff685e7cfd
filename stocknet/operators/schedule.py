"""Back-scheduling customer dates to production dispatch dates over a weekly timetable.

The timetable repeats every week, so "latest departure that still arrives by
the customer date" depends only on the route and the customer date's weekday.
It is precomputed as a 7-row-per-route offset table and applied with an
equi-join, instead of solving each order row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.functions.calendar import leg_days_back, leg_transit_days


def route_offsets(route_legs: DataFrame) -> DataFrame:
    """Days to subtract from a customer date per (origin, destination, weekday).

    Each leg gives a candidate departure; the latest departure is the smallest
    offset. Repeated legs change nothing.
    """
    return (route_legs
            .select("origin", "destination", "ship_day", "arrival_day",
                    F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
            .groupBy("origin", "destination", "weekday")
            .agg(F.min(leg_days_back(F.col("weekday"), F.col("ship_day"), F.col("arrival_day")))
                  .cast("int").alias("days_back")))


def days_until_arrival(route_legs: DataFrame) -> DataFrame:
    """Days from goods standing ready to their earliest arrival per (origin, destination, weekday)."""
    wait = F.pmod(F.col("ship_day") - F.col("weekday"), F.lit(7))
    return (route_legs
            .select("origin", "destination", "ship_day", "arrival_day",
                    F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
            .groupBy("origin", "destination", "weekday")
            .agg(F.min(wait + leg_transit_days(F.col("ship_day"), F.col("arrival_day"))).cast("int").alias("days_ahead")))


def backschedule_dispatch(requests: DataFrame, offsets: DataFrame,
                          origin: str = "origin", destination: str = "destination",
                          customer_date: str = "customer_date",
                          out: str = "dispatch_date") -> DataFrame:
    """Add the latest dispatch date that reaches ``destination`` by ``customer_date``.

    Rows with the same origin and destination keep their date; rows with no
    route or no date get NULL (use :func:`unroutable_orders` to reject them).
    The offset table is tiny and size-checked before it is broadcast.
    """
    off = offsets.select(
        F.col("origin").alias("_o"), F.col("destination").alias("_d"),
        F.col("weekday").alias("_w"), F.col("days_back").alias("_back"))
    joined = requests.join(
        off,
        (F.col(origin) == F.col("_o")) & (F.col(destination) == F.col("_d"))
        & (F.weekday(F.col(customer_date)) == F.col("_w")),
        "left")
    dispatch = (F.when(F.col(origin) == F.col(destination), F.col(customer_date))
                 .otherwise(F.date_sub(F.col(customer_date), F.col("_back"))))
    return joined.withColumn(out, dispatch).drop("_o", "_d", "_w", "_back")


def unroutable_orders(orders: DataFrame, route_legs: DataFrame, site: str = "production_site",
                      plant: str = "delivery_plant", customer_date: str = "customer_date") -> DataFrame:
    """Orders that cannot be back-scheduled: cross-plant with no leg for (site, plant)
    (``no_route``), or cross-plant with no date (``no_date``); ``no_route`` wins."""
    pairs = route_legs.select(F.col("origin").alias("_o"),
                                                 F.col("destination").alias("_d")).distinct()
    flagged = orders.join(pairs, (F.col(site) == F.col("_o")) & (F.col(plant) == F.col("_d")), "left")
    reason = (F.when(F.col("_o").isNull(), F.lit("no_route"))
               .when(F.col(customer_date).isNull(), F.lit("no_date")))
    return (flagged.where(~F.col(site).eqNullSafe(F.col(plant)))
                   .withColumn("reason", reason)
                   .where(F.col("reason").isNotNull())
                   .drop("_o", "_d"))


class UnroutableOrdersError(RuntimeError):
    """Raised before anything is written when some orders cannot be back-scheduled."""
