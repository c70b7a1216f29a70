"""JDBC sources for the card holder and member score imports.

Connection settings are always supplied by the caller.  The check-column filter of an
incremental import is pushed to the database by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """A database table as a DataFrame, read in parallel ranges of a numeric or date
    column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
