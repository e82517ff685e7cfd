"""Predicates and formulas of the planning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocknet.functions.parsing import QUANTITY_TYPE

# Indicator value of order-bound special stock and of the pooled general class.
BOUND_INDICATOR = "E"
GENERAL_CLASS = "general_stock"
# Order-key labels of general positions in the detail table.
GROUPED_ORDERS = "grouped_orders"
GENERAL_STOCK_POSITION = "general_stock_position"
# Material numbers starting with this are dummies in the safety master.
DUMMY_MATERIAL_PREFIX = "99"


def starts_with_any(text: Column, prefixes: Column) -> Column:
    """True when ``text`` starts with at least one element of the array ``prefixes``.

    Literal, case-sensitive comparison: ``_`` and ``.`` are ordinary characters,
    unlike in ``LIKE``. NULL text matches nothing.
    """
    return F.coalesce(F.exists(prefixes, lambda p: F.startswith(text, p)), F.lit(False))


def stock_class(indicator: Column) -> Column:
    """Special stock indicator with blank or NULL turned into the general class."""
    return F.when(F.coalesce(F.trim(indicator), F.lit("")) == "", F.lit(GENERAL_CLASS)).otherwise(indicator)


def is_bound_indicator(indicator: Column) -> Column:
    """Exactly ``E``; NULL counts as not bound."""
    return indicator.eqNullSafe(BOUND_INDICATOR)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(QUANTITY_TYPE))


def shortage(demand: Column, *supply: Column, plus: Column | None = None) -> Column:
    """``max(0, demand [+ plus] - sum(supply))`` as ``decimal(18,3)``; missing amounts are 0."""
    total = zero_if_null(demand)
    if plus is not None:
        total = total + zero_if_null(plus)
    for s in supply:
        total = total - zero_if_null(s)
    return F.greatest(F.lit(0).cast(QUANTITY_TYPE), total).cast(QUANTITY_TYPE)


def sum_quantity(c: Column) -> Column:
    """Sum of a quantity, NULL counted as 0, kept at ``decimal(18,3)``."""
    return F.coalesce(F.sum(zero_if_null(c)), F.lit(0)).cast(QUANTITY_TYPE)
