"""Working-day and weekly-timetable arithmetic as column expressions.

Weekdays count Monday as 0, matching the transport timetable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def nth_working_day_after(day: Column, n: int) -> Column:
    """The ``n``-th Monday-to-Friday day strictly after ``day`` (no holidays).

    For ``n <= 0`` the next calendar day is returned. The offset is closed
    form, so on a literal date Catalyst folds it to a constant.
    """
    if n <= 0:
        return F.date_add(day, 1)
    w = F.weekday(day)
    offset = F.lit(n) + 2 * F.floor((F.least(w, F.lit(4)) + F.lit(n)) / F.lit(5)) - F.greatest(w - 4, F.lit(0))
    return F.date_add(day, offset.cast("int"))


def horizon_cutoffs(as_of: date | Column, horizons) -> dict[int, Column]:
    """Cutoff date per horizon for a run date, constant-foldable if that is one date for all rows."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return {h: nth_working_day_after(day, h) for h in horizons}


def leg_transit_days(ship_day: Column, arrival_day: Column) -> Column:
    """Days a leg travels: ``(arrival - ship) mod 7``, a full week when they are equal."""
    t = F.pmod(arrival_day - ship_day, F.lit(7))
    return F.when(t == 0, F.lit(7)).otherwise(t)


def leg_days_back(weekday: Column, ship_day: Column, arrival_day: Column) -> Column:
    """Days from a customer date on ``weekday`` back to this leg's departure.

    Step back to the last arrival weekday on or before the date (arriving on
    the customer date is on time), then back by the leg's travel time.
    """
    return F.pmod(weekday - arrival_day, F.lit(7)) + leg_transit_days(ship_day, arrival_day)
