"""Versioned tables and append-only imports on any Hadoop-compatible file system.

A versioned table is a folder of numbered versions ``v=000001``, ``v=000002``, ...
Spark marks a version complete with ``_SUCCESS`` when its write job commits, so
readers that take the newest complete version see the old or the new rows, never an
empty or partial table.  Nothing is deleted: replacing a table publishes a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_file(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file, in place of an earlier one of that name; returns its path."""
    _, hpath, fs = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return path


class VersionedTable:
    """A table replaced by publishing numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        jvm, hpath, fs = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def current_path(self) -> str | None:
        v = self.versions()
        return self.version_path(v[-1]) if v else None

    def read(self, schema=None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if self.fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(path)

    def publish(self, df: DataFrame, single_file: bool = False, partition_by: Sequence[str] = (), **options) -> str:
        """Write ``df`` as the next version and return its path.

        The write fails if the version folder exists, so two runs never mix their
        files.  ``single_file`` gathers the rows into one file; use it only for small
        results such as reports.  ``partition_by`` names columns whose values become folders.
        """
        versions = self.versions()
        jvm, _, fs = _fs(self.spark, self.root)
        nxt = (versions[-1] if versions else 0) + 1
        while fs.exists(jvm.org.apache.hadoop.fs.Path(self.version_path(nxt))):
            nxt += 1  # an uncommitted attempt left a folder; never reuse it
        path = self.version_path(nxt)
        out = df.coalesce(1) if single_file else df
        writer = out.write.mode("errorifexists").format(self.fmt).partitionBy(*partition_by)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(path)
        return path


def import_snapshot(source: DataFrame, table: VersionedTable) -> str:
    """Replace a table with a full copy of ``source`` (nulls kept) by publishing it as
    the table's next version; returns the version folder."""
    return table.publish(source)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; existing files are never rewritten."""
    df.write.mode("append").parquet(path)


def high_water_mark(table: DataFrame, check_col: str):
    """Largest value of ``check_col`` in ``table`` as epoch microseconds (None if empty)."""
    row = table.agg(F.max(F.unix_micros(F.col(check_col))).alias("m")).first()
    return None if row is None else row["m"]


def rows_after_mark(source: DataFrame, check_col: str, mark_micros) -> DataFrame:
    """Source rows whose timestamp ``check_col`` is strictly after the mark.

    The mark becomes a timestamp literal, so a JDBC source receives the predicate.
    Rows with a null ``check_col`` never qualify.
    """
    col = F.col(check_col)
    if mark_micros is None:
        return source.filter(col.isNotNull())
    return source.filter(col > F.timestamp_micros(F.lit(mark_micros)))


def import_incremental(source: DataFrame, target_path: str, check_col: str) -> int | None:
    """Append to the target the source rows newer than the target's high-water mark.

    The mark is derived from the target on every run, so a second run with the same
    source appends nothing.  Returns the mark used, in epoch microseconds.
    """
    spark = source.sparkSession
    mark = None
    if path_exists(spark, target_path):
        mark = high_water_mark(spark.read.parquet(target_path), check_col)
    append_rows(rows_after_mark(source, check_col, mark), target_path)
    return mark
