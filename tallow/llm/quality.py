"""Quality rules: counts inside each text, and lines that many documents of a host share.

Everything here is built from Spark SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.session import shared_dir

_SPACES = r"' \t\n\u000B\u000C\r'"
_LINE_KEY = "xxhash64(lower(trim(l)))"

#: A line goes if more than so many different documents of one host hold it.
LINE_LIMIT = 20
#: A document goes if less than this percentage of its characters stays.
LEAST_LEFT = 20


def _measured(documents: DataFrame, host: str) -> DataFrame:
    """One narrow row per document: its counts, and the hash and length of each line."""
    texts = documents.select(
        F.col("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", "host", "text", F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')").alias("words"),
        F.expr(f"filter(split(text, '\\n', -1), l -> translate(l, {_SPACES}, '') != '')").alias("lines"))
    pairs = split.withColumn("pairs", F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"))
    fours = pairs.withColumn("fours", F.expr("zip_with(pairs, slice(pairs, 3, size(words)), (a, b) -> xxhash64(a, b))"))
    windows = fours.select(
        "doc_id", "host", F.expr("xxhash64(doc_id, text)").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr("char_length(regexp_replace(text, '[^#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.char_length("text").alias("chars"),
        F.expr(f"transform(lines, l -> struct({_LINE_KEY} as line, char_length(l) as line_chars))").alias("lines"),
        F.expr("""slice(zip_with(fours, slice(words, 5, size(words)), (a, b) -> xxhash64(a, b)),
                        1, greatest(size(words) - 4, 1))""").alias("runs"))
    # equal runs of five words stand side by side once sorted
    ordered = windows.withColumn("ordered", F.expr("""
        case when size(array_distinct(runs)) < size(runs)
             then array_sort(transform(runs, (h, i) -> struct(h as h, i as i))) end"""))
    repeats = ordered.withColumn("repeats", F.expr("""
        array_sort(transform(filter(
            transform(ordered, (x, k) -> struct(x.i as i, coalesce(x.h = get(ordered, k - 1).h, false)
                                                          or coalesce(x.h = get(ordered, k + 1).h, false) as twice)),
            x -> x.twice), x -> x.i))"""))
    return repeats.select(
        "doc_id", "host", "text_key", "chars", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("""coalesce(aggregate(transform(repeats, (x, k) -> least(5, coalesce(get(repeats, k + 1) - x, 5))),
                                     0L, (total, x) -> total + x), 0L)""").alias("n_repeat_words"),
        F.expr("xxhash64(transform(lines, l -> l.line))").alias("wording"), "lines")


def quality_report(documents: DataFrame, host: str = "source", line_limit: int = LINE_LIMIT,
                   least_left: int = LEAST_LEFT) -> DataFrame:
    """Judge every document by its own counts and by the lines it shares with others.

    ``documents`` needs ``doc_id``, ``text`` and the ``host`` column.  A text fails at once
    if it has fewer than 10 words, or if over 20% of its words lie in runs of five words
    that it repeats.  Lines are compared per host without case and outer blanks.  A line is
    boilerplate if more than ``line_limit`` different documents of the host hold it.  Copies,
    whose lines are all the same, count as one document, so a text isn't lost for being copied.
    A document with less than ``least_left`` percent of its characters outside boilerplate
    is rejected.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, and
    ``cut_lines``, the hashes of its boilerplate lines.  A null text counts as empty and
    fails; a null host is a host of its own.
    """
    shared_dir(documents.sparkSession)
    measured = _measured(documents, host).checkpoint()
    lines = (measured.groupBy("doc_id", "text_key", "host", "wording").agg(F.any_value("lines").alias("lines"))
                     .select("doc_id", "text_key", "host", "wording", F.inline("lines")))
    boilerplate = (lines.select("host", "line", "wording").distinct()
                        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("different"))
                        .filter(F.col("different") > line_limit).select("host", "line"))
    cut = (lines.join(boilerplate, ["host", "line"]).groupBy("doc_id", "text_key")
                .agg(F.sum("line_chars").alias("cut_chars"), F.collect_set("line").alias("cut_lines"))
                .withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"}))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("chars") - F.coalesce("cut_chars", F.lit(0))
    return (measured.drop("lines", "wording", "host")
                    .join(cut, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left")
                    .withColumn("base_failed", failed)
                    .withColumn("kept", ~failed & (left * 100 >= F.col("chars") * least_left))
                    .drop("cut_id", "cut_key", "cut_chars", "chars"))


def keep_good_documents(documents: DataFrame, host: str = "source", line_limit: int = LINE_LIMIT,
                        least_left: int = LEAST_LEFT) -> DataFrame:
    """The documents that pass, with their boilerplate lines cut from ``text``.

    Columns and other values stay as they are; see :func:`quality_report` for the rules.
    """
    verdicts = (quality_report(documents, host, line_limit, least_left).filter("kept")
                .groupBy("doc_id", "text_key").agg(F.any_value("cut_lines").alias("cut")))
    # a document's own columns stay inside a struct, so none of them can clash with the verdict's
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"),
                            F.expr("xxhash64(doc_id, coalesce(cast(text as string), ''))").alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    text = F.expr(f"""case when cut is null then document.text else array_join(
        filter(split(document.text, '\\n', -1), l -> not array_contains(cut, {_LINE_KEY})), '\\n') end""")
    return (rows.join(verdicts.hint("shuffle_hash"), same)
                .select(F.col("document").withField("text", text).alias("document")).select("document.*"))
