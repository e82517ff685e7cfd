"""Reading a folder of exported workbooks (``.xlsx``) into one table.

Spark has no workbook source, so each file is loaded as one binary row and
decoded by a small reader inside ``mapInPandas``: the work spreads over
executors one file per task, and rows are emitted in batches so a large
sheet never has to sit in memory twice. Only the named sheet is read; cells
are matched to header names by their column letters, so sparse rows (absent
cells) read as NULL in the right column.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
EXPORT_SHEET = "Exported data"
_BATCH = 5000

# The decoder runs on executors; shipping this module with the task (it needs
# only the standard library and pandas) means executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sheet_member(book: zipfile.ZipFile, sheet_name: str) -> str | None:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rid = None
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        if sheet.get("name") == sheet_name:
            rid = sheet.get(f"{_REL}id")
    if rid is None:
        return None
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def _convert(value, spark_type):
    if value is None:
        return None
    if isinstance(spark_type, StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if isinstance(spark_type, (DoubleType,)):
        return float(value) if not isinstance(value, str) else pd.to_numeric(value, errors="coerce")
    if isinstance(spark_type, LongType):
        return int(float(value))
    return value


def _rows_of_file(path: str, content: bytes, sheet_name: str, fields: list[StructField]):
    """Yield (data row number, {column name: value}) for each data row of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        member = _sheet_member(book, sheet_name)
        if member is None:
            return
        shared = _shared_strings(book)
        header: dict[str, str] | None = None
        header_row = 0
        with book.open(member) as sheet:
            rows = None
            for event, elem in ET.iterparse(sheet, events=("start", "end")):
                if event == "start" and elem.tag == f"{_MAIN}sheetData":
                    rows = elem
                if event == "start" or elem.tag != f"{_MAIN}row":
                    continue
                cells = {}
                for cell in elem.iter(f"{_MAIN}c"):
                    m = _CELL_REF.match(cell.get("r", ""))
                    if m:
                        cells[m.group(1)] = _cell_value(cell, shared)
                row_number = int(elem.get("r"))
                rows.clear()  # also lets go of the row itself
                if header is None:
                    header = {letter: str(name) for letter, name in cells.items() if name is not None}
                    header_row = row_number
                    continue
                by_name = {header[letter]: value for letter, value in cells.items() if letter in header}
                yield row_number - header_row, by_name


def read_workbooks(spark: SparkSession, path: str, schema: StructType, sheet_name: str = EXPORT_SHEET,
                   glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of every workbook under ``path``.

    Output columns: ``src_file`` (file name), ``src_row`` (1-based data row
    within the file) and the fields of ``schema`` with their declared types.
    Text keeps leading zeros and spaces; absent cells are NULL; other sheets
    are ignored.
    """
    fields = list(schema.fields)
    out_schema = StructType([StructField("src_file", StringType()), StructField("src_row", LongType()), *fields])
    columns = out_schema.fieldNames()

    def decode(batches):
        for batch in batches:
            for path_value, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path_value)
                rows = []
                for number, values in _rows_of_file(path_value, bytes(content), sheet_name, fields):
                    rows.append([name, number] + [_convert(values.get(f.name), f.dataType) for f in fields])
                    if len(rows) >= _BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInPandas(decode, out_schema)
