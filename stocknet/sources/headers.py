"""Conforming exported tables to the engine's column names and types.

Planning exports arrive with localised or remote-table headers (some contain
dots and spaces). ``conform_schema`` renames them by name, adds absent
columns as typed NULLs and casts with ``try_cast`` so a bad cell becomes NULL
instead of failing the job. Identifiers always stay text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Source header -> column name, per table, as the exports and remote tables name them.
EXPORT_HEADERS: dict[str, dict[str, str]] = {
    "open_orders": {
        "Odbiorca materiałów": "receiver",
        "Materiał": "mat_number",
        "Nazwa": "mat_description",
        "Dokument sprzedaży": "customer_order_number",
        "Pozycja": "customer_order_position",
        "Kontroler MRP": "mrp_controller",
        "Ilość zlecenia": "orders_quantity",
        "WADAT": "dispatch_date_original",
    },
    "order_items": {"VBELN": "customer_order_number", "POSNR": "customer_order_position",
                    "WERKS": "delivery_plant", "SOBKZ": "special_stock_indicator"},
    "requirements": {"VBELN": "customer_order_number", "POSNR": "customer_order_position",
                     "SOBKZ": "special_stock_indicator"},
    "safety_stock": {
        "Materiał": "mat_number",
        "Zakład": "plant",
        "Opis": "mat_description",
        "Kontroler MRP": "mrp_controller",
        "Column": "stock_quantity",
        "Column 2": "safety_stock",
    },
    "kanban": {
        "NrMat.": "mat_number",
        "L.poj.aktiv": "num_of_containers",
        "Zawart pojemn": "container_capacity",
        "Krótki tekst mater.:": "mat_name",
    },
    "transit": {
        "Materiał": "mat_number",
        "Zakład": "plant",
        "Zakład dostarczający": "supplying_plant",
        "Ilość": "transit_quantity",
        "Zapas specjalny": "special_stock_indicator",
        "Dok.zaopatrz.": "purchase_order_number",
        "Pozycja": "purchase_order_position",
    },
    "po_links": {"EBELN": "purchase_order_number", "EBELP": "purchase_order_position",
                 "VBELN": "customer_order_number", "VBELP": "customer_order_position"},
    "stock": {
        "Materiał": "mat_number",
        "Nieogr. wykorz.": "stock_quantity",
        "Dokument SD": "customer_order_number",
        "Pozycja": "customer_order_position",
        "Zakład": "delivery_plant",
        "Skład": "storage_location",
    },
    "raw_records": {"WA": "record"},
}

_NUMERIC = {"stock_quantity", "safety_stock", "num_of_containers", "container_capacity", "transit_quantity"}


def column_types(table: str) -> dict[str, DataType]:
    """Declared type of each conformed column: quantities are doubles, everything else text."""
    return {name: (DoubleType() if name in _NUMERIC else StringType())
            for name in EXPORT_HEADERS[table].values()}


def conform_schema(df: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Rename ``df``'s source headers to column names, then select and type the table's columns.

    Headers already carrying the column name are kept; absent columns become
    typed NULLs; ``keep`` names extra columns (such as ``src_row``) to carry
    through unchanged.
    """
    renames = {src: dst for src, dst in EXPORT_HEADERS[table].items() if src in df.columns}
    named = df.withColumnsRenamed(renames)
    present = set(named.columns)
    typed = [(F.col(f"`{c}`").try_cast(t) if c in present else F.lit(None).cast(t)).alias(c)
             for c, t in column_types(table).items()]
    return named.select(*[F.col(f"`{c}`") for c in (keep or []) if c in present], *typed)


def conform_sources(exports: dict[str, DataFrame]) -> DataFrame:
    """All rows of several exports in one table of conformed columns, with their ``source``.

    ``exports`` maps table names to DataFrames under their export headers.
    Columns that a source does not have are NULL, surplus ones are dropped, and
    a missing header raises.
    """
    parts = []
    for table, df in exports.items():
        if missing := [h for h in EXPORT_HEADERS[table] if h not in df.columns]:
            raise ValueError(f"export of {table} lacks headers {missing}")
        parts.append(conform_schema(df, table).withColumn("source", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
