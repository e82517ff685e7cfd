"""Reading the daily open-order export: ``;``-separated UTF-8 text with a header line.

Columns are bound by header name, never by position, and every value stays
text (leading zeros, spaces and Unicode kept). Lines with the wrong number of
fields are set aside with their line number instead of being half-read.

Many tasks share one file. A quoted value may hold line breaks, so whether a
line starts a record depends on all quotes before it. Each line is therefore
judged for both cases, a quoted value being open before it or not; running
over the lines of a split, then over the splits of a file, tells which holds.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stocknet.session import fresh_folder

ORDER_EXPORT_COLUMNS = ["receiver", "mat_number", "mat_description", "customer_order_number",
                        "customer_order_position", "mrp_controller", "orders_quantity", "dispatch_date_original"]
_BAD = "_bad_record"
_FORMAT = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "",
           "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "columnNameOfCorruptRecord": _BAD}
_QUOTED_VALUE = r'(^|;)"[^"]*+(?:""[^"]*+)*+"'


def _leaves_open(line: Column) -> Column:
    """Whether a quoted value that begins in ``line`` goes on after it."""
    return F.regexp_replace(line, _QUOTED_VALUE, "$1").rlike('(^|;)"')


def _lines(spark: SparkSession, path: str, in_parts: bool) -> DataFrame:
    """The lines of all files, written once: splits of files may differ from scan to scan, those of the table stay.

    ``if_closed`` and ``if_open`` say whether a quoted value is open after the line, by the case before it.
    """
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    if in_parts:
        file, start = F.regexp_replace(file, "/[^/]*$", ""), F.struct(F.col("_metadata.file_name").alias("part"), start.alias("start"))
    text = spark.read.text(path, lineSep="\n").select(
        file.alias("src_file"), start.alias("split"),
        F.monotonically_increasing_id().alias("at"), "value")
    judged = text.withColumns({
        "if_closed": _leaves_open(F.col("value")), "if_open": _leaves_open(F.concat(F.lit('"'), "value")),
        "blank": F.col("value").isin("", "\r")})
    folder = fresh_folder(spark, "export-lines")
    judged.write.parquet(folder)
    return spark.read.schema(judged.schema).parquet(folder)


def _chained(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """``if_closed`` and ``if_open`` of each row, now by the case before the window's first row.

    A row with two equal answers settles the case, one that swaps them turns it over, all others leave it.
    """
    turns = F.sum((F.col("if_closed") & ~F.col("if_open")).cast("long")).over(order)
    settled = F.last(F.when(F.col("if_closed") == F.col("if_open"), F.struct("if_closed", "turns")), ignorenulls=True)
    steps = steps.withColumn("turns", turns).withColumn("settled", settled.over(order))
    turned = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    return steps.withColumns({"if_closed": F.coalesce("settled.if_closed", F.lit(False)) != turned,
                              "if_open": F.coalesce("settled.if_closed", F.lit(True)) != turned}).drop("turns", "settled")


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """(src_file, src_row, record) of files in which every line is a record."""
    splits = lines.groupBy("src_file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("src_file").orderBy("split")) - F.col("n")
    splits = splits.select("src_file", "split", (before - F.col("first")).alias("shift"))
    return lines.join(splits, ["src_file", "split"]).select("src_file", (F.col("at") + F.col("shift")).alias("src_row"),
                                                            F.col("value").alias("record"))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """(src_file, src_row, record) of files with blank lines or with records over several lines."""
    in_split = Window.partitionBy("src_file", "split").orderBy("at")
    in_file = Window.partitionBy("src_file").orderBy("split")
    lines = _chained(lines, in_split).withColumns({"open_0": F.lag("if_closed", 1, False).over(in_split),
                                                   "open_1": F.lag("if_open", 1, True).over(in_split)})
    starts = lambda was_open: F.sum((~F.col(was_open) & ~F.col("blank")).cast("long")).over(in_split)
    lines = lines.withColumns({"n_0": starts("open_0"), "n_1": starts("open_1")})

    ends = lines.groupBy("src_file", "split").agg(F.max(F.struct("at", "if_closed", "if_open", "n_0", "n_1")).alias("end"))
    splits = (_chained(ends.select("src_file", "split", "end.*"), in_file)
              .withColumn("open", F.lag("if_closed", 1, False).over(in_file))
              .withColumn("n", F.when(F.col("open"), F.col("n_1")).otherwise(F.col("n_0"))))
    splits = splits.select("src_file", "split", "open", (F.sum("n").over(in_file) - F.col("n")).alias("before"))

    true_case = lambda name: F.when(F.col("open"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    return (lines.join(splits, ["src_file", "split"]).where(true_case("open") | ~F.col("blank"))
            .groupBy("src_file", (F.col("before") + true_case("n") - 1).alias("src_row"))
            .agg(F.sort_array(F.collect_list(F.struct("split", "at", "value"))).alias("parts"))
            .select("src_file", "src_row", F.array_join("parts.value", "\n").alias("record")))


def _fields(header: str, columns: list[str], header_names: dict[str, str], file: str) -> Column:
    """The wanted columns of a ``record`` under this header, and the record itself if its field count differs."""
    names = [header_names.get(h, h) for h in next(csv.reader([header], delimiter=";"))]
    if missing := [c for c in columns if names.count(c) != 1]:
        raise ValueError(f"export header of {file} lacks columns {missing}, or repeats them")
    schema = ", ".join([f"_{i} string" for i in range(len(names))] + [f"{_BAD} string"])
    found = F.from_csv(F.regexp_replace("record", r"\r\z", ""), schema, _FORMAT)
    return F.transform(F.array(found), lambda x: F.struct(*[x[f"_{names.index(c)}"].alias(c) for c in columns], x[_BAD].alias(_BAD)))[0]


def read_order_export(spark: SparkSession, path: str, columns: list[str] = ORDER_EXPORT_COLUMNS,
                      header_names: dict[str, str] | None = None, in_parts: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read the export(s) at ``path``; returns ``(rows, rejects)``.

    ``rows`` has ``src_file``, ``src_row`` (1 = first record after the header of
    its file; blank lines do not count) and ``columns`` as text. Every file is
    bound by its own header, one line, so exports may order their columns
    differently; the plan grows with the number of different headers, not of
    files. ``header_names`` maps localised headers to column names (for example
    ``EXPORT_HEADERS["open_orders"]``); other headers must already be column
    names. ``rejects`` has ``src_file``, ``src_row`` and the raw ``record`` of
    records whose field count differs from the header's, followed by the fields
    as far as they could be read. A quoted value that is never closed takes in
    the rest of its file. Lines end in LF or CR LF.

    With ``in_parts`` the files of a folder are one export, cut after a line, in
    order of their names: the first alone has the header, line numbers run on
    from part to part, and ``src_file`` is the folder.
    """
    lines = _lines(spark, path, in_parts)
    files = (lines.groupBy("src_file").agg(F.bool_or(F.col("if_closed") | F.col("blank")).alias("joined"),
                                           F.min(F.when(~F.col("blank"), F.struct("split", "at", "value"))).alias("first"))
             .where("first IS NOT NULL")
             .select("src_file", "joined", F.regexp_replace("first.value", r"^\x{FEFF}|\r\z", "").alias("header")))
    layouts = files.groupBy("header").agg(F.min("src_file").alias("file"), F.bool_or("joined").alias("joined"),
                                          F.bool_and("joined").alias("all_joined")).collect()
    if not layouts:
        raise ValueError(f"no export lines at {path}")
    fields = F.coalesce(*[F.when(F.col("header") == x["header"], _fields(x["header"], columns, header_names or {}, x["file"]))
                          for x in layouts])
    of = lambda kind: lines.join(files.where(kind), "src_file", "left_semi")
    records = [_numbered_lines(of("NOT joined"))] if not all(x["all_joined"] for x in layouts) else []
    records += [_joined_lines(of("joined"))] if any(x["joined"] for x in layouts) else []
    found = (records[0] if len(records) == 1 else records[0].unionByName(records[1])).where("src_row > 0")
    found = found.join(files.select("src_file", "header"), "src_file").select("src_file", "src_row", fields.alias("fields"))
    found = found.select("src_file", "src_row", "fields.*")
    rows = found.where(F.col(_BAD).isNull()).select("src_file", "src_row", *columns)
    return rows, found.where(F.col(_BAD).isNotNull()).select("src_file", "src_row", F.col(_BAD).alias("record"), *columns)
