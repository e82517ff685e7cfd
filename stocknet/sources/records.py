"""Decoding undelimited remote table rows into typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.functions.parsing import strip_whitespace

# Field separator of remote records.
FIELD_SEPARATOR = "§"
ORDER_ITEM_FIELDS = ["customer_order_number", "customer_order_position", "delivery_plant",
                     "special_stock_indicator"]


def decode_records(raw: DataFrame, fields: list[str] = ORDER_ITEM_FIELDS, record_col: str = "record") -> DataFrame:
    """Split each record on the separator into ``fields``.

    Fields are stripped of outer white space; short records are padded with
    ``''`` and surplus fields dropped, so nothing is NULL. ``get`` is used
    instead of indexing so a short record never fails under ANSI mode.
    """
    parts = F.split(F.col(record_col), FIELD_SEPARATOR, -1)
    decoded = [F.coalesce(strip_whitespace(F.get(parts, i)), F.lit("")).alias(name)
               for i, name in enumerate(fields)]
    keep = [c for c in raw.columns if c != record_col]
    return raw.select(*keep, *decoded)
