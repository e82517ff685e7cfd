"""Partitioned Parquet tables that change in one step.

Every write puts its rows into new folders, one for each partition that it
replaces, which nothing reads yet. A small text file then lists the current
folder of every partition. It gets its final name, the next version number,
by one rename, and readers follow the newest list. Whenever a write stops, they see
the table as it was before or as it is after, never parts of both. Folders
that no list names any more stay on disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Folder of the lists, hidden from Spark's readers, and the innermost level of the table's folders.
LISTS, WRITE = "_versions", "written"


@dataclass(frozen=True)
class VersionedTable:
    """The table below ``path``, partitioned by ``partitions``."""

    spark: SparkSession
    path: str
    partitions: tuple[str, ...]

    def _hadoop(self, path: str):
        """A Hadoop path and its file system, which may be any that Spark can write to."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where, where.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest version, 0 before the first write."""
        folder, files = self._hadoop(f"{self.path}/{LISTS}")
        if not files.exists(folder):
            return 0
        return max((int(x.getPath().getName()) for x in files.listStatus(folder) if x.getPath().getName().isdigit()), default=0)

    def folders(self, version: int | None = None) -> dict[str, str]:
        """The folder of every partition, by the partition's own path, in the newest or an older version."""
        version = self.version() if version is None else version
        if not version:
            return {}
        at, files = self._hadoop(f"{self.path}/{LISTS}/{version:09d}")
        stream = files.open(at)
        try:
            lines = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return {line.rsplit("/", 1)[0]: line for line in lines}

    def read(self, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The table's rows, or None before the first write.

        With a ``schema``, values of partition columns such as ``0301`` stay text.
        """
        folders = self.folders(version)
        if not folders:
            return None
        reader = self.spark.read.option("basePath", self.path)
        rows = (reader if schema is None else reader.schema(schema)).parquet(*[f"{self.path}/{x}" for x in folders.values()])
        return rows.drop(WRITE) if schema is None else rows.select(schema.fieldNames())

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of the partitions that they fall into; all others stay."""
        self._publish(self._write(rows))

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` into new folders; returns those, relative to the table."""
        name = uuid.uuid4().hex
        (rows.withColumn(WRITE, F.lit(name)).write.mode("append").partitionBy(*self.partitions, WRITE).parquet(self.path))
        pattern, files = self._hadoop("/".join([self.path, *["*"] * len(self.partitions), f"{WRITE}={name}"]))
        levels = len(self.partitions) + 1
        return ["/".join(x.getPath().toString().split("/")[-levels:]) for x in files.globStatus(pattern) or ()]

    def _publish(self, written: list[str]) -> None:
        """Make the written folders current. If another write got in between, its changes are kept."""
        if not written:
            return
        while True:
            version = self.version()
            folders = self.folders(version) | {x.rsplit("/", 1)[0]: x for x in written}
            draft = self._draft("\n".join(sorted(folders.values())))
            try:
                return self._rename(draft, f"{self.path}/{LISTS}/{version + 1:09d}")
            except Py4JJavaError as err:
                if "FileAlreadyExistsException" not in str(err.java_exception.getClass().getName()):
                    raise

    def _draft(self, text: str) -> str:
        path = f"{self.path}/{LISTS}/draft-{uuid.uuid4().hex}"
        at, files = self._hadoop(path)
        stream = files.create(at)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        return path

    def _rename(self, source: str, target: str) -> None:
        """Give a file its new name, unless there is one of that name."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(source), hadoop.Path(target)
        context = hadoop.FileContext.getFileContext(target.getFileSystem(self.spark._jsc.hadoopConfiguration()).makeQualified(target).toUri(),
                                                    self.spark._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        context.rename(source, target, no_options)
