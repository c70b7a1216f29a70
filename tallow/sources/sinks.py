"""Report sinks: small reports in one file, and exports in folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallow.sources.store import VersionedTable, write_file


def csv_line(columns: Sequence[str]) -> Column:
    """The columns as one CSV record: values in quotes, nothing for a null."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def write_csv_report(report: DataFrame, path: str) -> str:
    """Write a small report, such as a top-k list, to the file ``path`` in place of an earlier one.

    The rows keep their order and go through the driver.  Returns the path.
    """
    lines = [",".join(report.columns), *(r.line for r in report.select(csv_line(report.columns).alias("line")).collect())]
    return write_file(report.sparkSession, path, "".join(f"{line}\n" for line in lines))


def write_chart(chart: DataFrame, path: str, day_col: str = "chart_day", rank_col: str = "rank",
                song_col: str = "song_id") -> str:
    """Write the chart to the file ``path`` as ``day-of-month<TAB>song`` lines, best first within each day.

    An earlier chart is replaced.  The chart holds at most n songs per day, so it is small.
    """
    rows = chart.orderBy(day_col, rank_col).select(F.dayofmonth(day_col).alias("day"), F.col(song_col).alias("song")).collect()
    return write_file(chart.sparkSession, path, "".join(f"{r.day}\t{r.song}\n" for r in rows))


def export_table(df: DataFrame, path: str) -> str:
    """Publish a table of any size as the next version of a CSV export with a header; returns its folder."""
    return VersionedTable(df.sparkSession, path, fmt="csv").publish(df, header="true", escape='"')


def export_by_key(df: DataFrame, key: str, path: str) -> str:
    """Publish one CSV folder with a header per value of ``key``; returns the folder of the new version.

    The files are partitioned on a copy of the key, so the key stays a column inside
    every file.  A value with many rows is written by many tasks.
    """
    copy = f"{key}_part"
    return VersionedTable(df.sparkSession, path, fmt="csv").publish(
        df.withColumn(copy, F.col(key)), partition_by=[copy], header="true", escape='"')
