"""Operators on tables where one key holds a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallow.operators.ranking import ordered_positions, running_total
from tallow.operators.sequence import previous_values
from tallow.operators.upsert import latest_per_key
from tests.conftest import spark_rows


def _hot_table(spark, n=3000):
    # One hot card takes every third arrival; the others share the rest.
    return spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 97).cast("string"))).alias("card_id"),
        (F.col("id") * 7 % 1000).cast("string").alias("postcode"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") * 10).alias("t"))


def test_previous_values_match_plain_lag_with_hot_key(spark):
    df = _hot_table(spark)
    timed = F.col("t").isNotNull()
    got = previous_values(df, "card_id", "seq", ["postcode", "t"], "p_", block=64, eligible=timed)
    got = got.filter(timed).select("seq", "p_postcode", "p_t")
    w = Window.partitionBy("card_id").orderBy("seq")
    plain = df.filter(timed).select("seq", F.lag("postcode").over(w).alias("p_postcode"),
                                    F.lag("t").over(w).alias("p_t"))
    assert spark_rows(got) == spark_rows(plain)


def test_positions_match_row_number_with_hot_group(spark):
    df = _hot_table(spark).select("card_id", "seq")
    got = ordered_positions(df, [F.col("seq").desc()], group_cols=["card_id"], out="pos")
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("card_id").orderBy(F.col("seq").desc())))
    assert spark_rows(got) == spark_rows(plain)


def test_running_total_without_groups(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") % 5).alias("v"))
    got = running_total(df, [F.col("k").asc()], F.col("v"), out="s")
    plain = df.withColumn("s", F.sum("v").over(Window.orderBy("k")))
    assert spark_rows(got) == spark_rows(plain)


def test_latest_per_key_with_many_writes_to_one_key(spark):
    df = _hot_table(spark).select("card_id", "seq", "postcode")
    got = latest_per_key(df, ["card_id"], "seq")
    w = Window.partitionBy("card_id").orderBy(F.col("seq").desc())
    plain = df.withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r")
    assert spark_rows(got) == spark_rows(plain)
