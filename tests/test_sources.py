"""Round trips: tables written as the raw text files, read back through the readers."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.jobs import cards
from tallow.plans import profiles as P
from tallow.plans.fraud import latest_postcodes
from tallow.session import scratch_path
from tallow.sources import files
from tallow.sources.history import read_history
from tallow.sources.playlog import parse_play_log
from tallow.sources.sinks import csv_line, export_by_key, write_chart, write_csv_report
from tallow.sources.store import write_file
from tests.conftest import spark_rows


def test_history_csv_round_trip(spark, sf01):
    table = spark.read.parquet(f"{sf01}/card_transactions.parquet")
    path = scratch_path(spark, "history-csv")
    table.write.option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(path)
    from_csv = P.stored_transactions(read_history(spark, path, fmt="csv"))
    assert spark_rows(from_csv) == spark_rows(cards.load_card_history(spark, sf01))


def test_named_csv_keeps_leading_zeros(spark, sf01):
    table = spark.read.parquet(f"{sf01}/user_activity.parquet")
    path = scratch_path(spark, "activity-csv")
    table.write.option("ignoreTrailingWhiteSpace", "false").csv(path)
    back = files.read_csv_named(spark, path, files.HEADERLESS_COLUMNS["user_activity"])
    assert spark_rows(back) == spark_rows(table)


# Made-up values that a careless reader would split, trim, convert or lose.
ODD_TEXTS = ["000000", "9.00E+00", "", None, " padded ", 'a "quoted", value', "two\nlines", "a\r\nb", "back\\slash\\", "😀 é", "#x", '"']


def test_typed_csv_keeps_values_and_drops_malformed_records(spark):
    rows = [(i, text, 0.5) for i, text in enumerate(ODD_TEXTS)]
    lines = spark.createDataFrame(rows, "id long, text string, share double").select(csv_line(["id", "text", "share"])).collect()
    broken = ["7,true", "8,a,b", '9,"x",0.5,more']
    path = f"{scratch_path(spark, 'typed')}/file.csv"
    write_file(spark, path, "\n".join(["id,text,share", *(r[0] for r in lines), *broken, '99,"last",1']))
    back = files.read_csv_typed(spark, path, T.StructType.fromDDL("id long, text string, share double"))
    assert sorted(map(tuple, back.collect())) == [*rows, (99, "last", 1.0)]
    assert back.count() == len(rows) + 1 and back.select("id").distinct().count() == len(rows) + 1


def test_headerless_csv_keeps_every_value(spark):
    rows = [(text, str(i)) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS])]
    path = scratch_path(spark, "named")
    spark.createDataFrame(rows, "a string, b string").select(csv_line(["a", "b"]).alias("value")).repartition(3).write.text(path)
    assert sorted(files.read_csv_named(spark, path, ["a", "b"]).collect(), key=lambda r: int(r.b)) == rows


def test_play_log_text_round_trip(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/play_log.parquet").filter(F.col("line").isNotNull() & (F.col("line") != ""))
    path = scratch_path(spark, "play-log-text")
    lines.write.text(path)
    back = parse_play_log(files.read_lines(spark, path))
    assert spark_rows(back) == spark_rows(parse_play_log(lines))


def test_postcode_file_last_line_wins(spark, sf01):
    table = spark.read.parquet(f"{sf01}/postcodes.parquet").orderBy("line_no")
    path = scratch_path(spark, "postcodes-csv")
    table.drop("line_no").coalesce(1).write.csv(path)
    back = latest_postcodes(files.read_postcodes_csv(spark, path))
    assert spark_rows(back) == spark_rows(latest_postcodes(table))


def test_a_second_report_replaces_the_first(spark):
    df = spark.createDataFrame([("n2", 0.5), ("n1", None)], "notificationid string, ctr double")
    path = f"{scratch_path(spark, 'report')}/top.csv"
    write_csv_report(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["notificationid,ctr", '"n2","0.5"', '"n1",']
    write_csv_report(df.filter("ctr > 0.3"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["notificationid,ctr", '"n2","0.5"']


def test_export_works_after_an_interrupted_one(spark):
    path = scratch_path(spark, "interrupted")
    df = spark.createDataFrame([("n1", "u1")], "notificationid string, userid string")
    write_file(spark, f"{path}/v=000001/left-over", "half a row")
    assert export_by_key(df, "notificationid", path).endswith("v=000002")
    assert export_by_key(df, "notificationid", path).endswith("v=000003")


def test_audience_export_keeps_key_in_files(spark):
    df = spark.createDataFrame([("n1", "u1", "a"), ("n1", "u2", "a"), ("n2", "u3", "b")],
                               "notificationid string, userid string, artistid string")
    folder = export_by_key(df, "notificationid", scratch_path(spark, "export"))
    one = spark.read.option("header", "true").csv(f"{folder}/notificationid_part=n1")
    assert sorted(tuple(r) for r in one.collect()) == [("n1", "u1", "a"), ("n1", "u2", "a")]


def test_chart_lines(spark):
    import datetime as dt

    chart = spark.createDataFrame([(dt.date(2018, 12, 25), 2, "s2", 0.1), (dt.date(2018, 12, 25), 1, "s1", 0.9),
                                   (dt.date(2018, 12, 26), 1, "s3", 0.5)],
                                  "chart_day date, rank int, song_id string, score double")
    path = f"{scratch_path(spark, 'chart')}/chart.txt"
    for _ in range(2):
        write_chart(chart.repartition(3), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["25\ts1", "25\ts2", "26\ts3"]
