"""Written tables: the per-line positions table and the dated KPI history.

Both are partitioned Parquet. A run replaces exactly the partitions that it
produces, all of them in one step (see :mod:`stocknet.sources.versions`): a
reader sees the table before or after the run, and a run that stopped part-way
changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from stocknet.functions.parsing import QUANTITY_TYPE
from stocknet.operators.netting import DEFAULT_HORIZONS, kpi_columns, position_columns
from stocknet.sources.versions import VersionedTable

POSITION_PARTITIONS = ("department", "line")
HISTORY_PARTITIONS = ("run_date", "department")

# Written with one row per line of a run, so a line left without positions
# still has its partition replaced; never returned by ``read_positions``.
LINE_MARKER = "line_marker"


def positions_schema(horizons=DEFAULT_HORIZONS) -> StructType:
    text = {"department", "line", "mat_number", "delivery_plant", "customer_order_number",
            "customer_order_position"}
    return StructType([StructField(c, StringType() if c in text else QUANTITY_TYPE)
                       for c in position_columns(horizons)] + [StructField(LINE_MARKER, BooleanType())])


def history_schema(horizons=DEFAULT_HORIZONS) -> StructType:
    return StructType([StructField("run_date", DateType()), StructField("department", StringType()),
                       StructField("line", StringType())]
                      + [StructField(c, LongType()) for c in kpi_columns(horizons)])


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with an explicit schema (so partition values such
    as ``0301`` stay text), or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def stored_history_schema(history: VersionedTable) -> StructType | None:
    """Columns of a written history, or None if there is none yet.

    Types of partition columns are guessed from folder names on reading, so
    those come from the declared history.
    """
    found = history.read()
    if found is None:
        return None
    declared = history_schema()
    return StructType([declared[name] for name in HISTORY_PARTITIONS]
                      + [f for f in found.schema.fields if f.name not in HISTORY_PARTITIONS])


def write_positions(positions: DataFrame, path: str, run_lines: DataFrame | None = None) -> None:
    """Write netted positions partitioned by department and line.

    The partitions of the run's lines are replaced and all others are left
    alone. ``run_lines`` (department, line) names the lines of the run; each
    gets a marker row, so a line that ends with no positions still has its
    previous positions replaced. Without it, the lines present in
    ``positions`` are the run.
    """
    rows = positions.withColumn(LINE_MARKER, F.lit(False))
    if run_lines is not None:
        markers = run_lines.select("department", "line").distinct().withColumn(LINE_MARKER, F.lit(True))
        rows = rows.unionByName(markers, allowMissingColumns=True)
    VersionedTable(positions.sparkSession, path, POSITION_PARTITIONS).replace(rows)


def read_positions(spark: SparkSession, path: str, horizons=DEFAULT_HORIZONS) -> DataFrame:
    schema = positions_schema(horizons)
    df = VersionedTable(spark, path, POSITION_PARTITIONS).read(schema)
    if df is None:
        df = spark.createDataFrame([], schema)
    return df.where(~F.coalesce(F.col(LINE_MARKER), F.lit(False))).select(*position_columns(horizons))


def align_to_history(kpis: DataFrame, schema: StructType) -> DataFrame:
    """Fit KPI rows to the history's columns: unknown columns dropped, absent ones NULL."""
    present = set(kpis.columns)
    return kpis.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def append_kpi_history(kpis: DataFrame, path: str, horizons=DEFAULT_HORIZONS) -> None:
    """Add KPI rows to the history partitioned by run date and department.

    Rows are typed; rerunning a date and department replaces that partition
    instead of duplicating it; other dates stay. An existing history keeps its
    columns, whatever horizons the run has. A failed write raises.
    """
    history = VersionedTable(kpis.sparkSession, path, HISTORY_PARTITIONS)
    history.replace(align_to_history(kpis, stored_history_schema(history) or history_schema(horizons)))


def read_history(spark: SparkSession, path: str, horizons=DEFAULT_HORIZONS) -> DataFrame:
    schema = history_schema(horizons)
    df = VersionedTable(spark, path, HISTORY_PARTITIONS).read(schema)
    return spark.createDataFrame([], schema) if df is None else df
