"""Allow or block URLs by host and path rules.

Each URL is expanded into the expressions that could name a fitting rule: its host and
every parent domain, with every leading folder of its path.  Expressions meet rules on a
short hash first; full digests, the rest of the path and precedence decide afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as ``(verdict, host, path)``."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("verdict", "host", "path"), rule))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def _key(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's.  The longest fitting rule
    decides, then the one with the longer host, then ``block``; without any the verdict is
    ``default`` and ``rule`` is null.  A null URL, or one without ``://``, has an empty host
    and path and fits no rule.  Own columns of those names are replaced.

    Only different (host, path) pairs are expanded, and no deeper than the deepest rule, so a
    busy site costs a few rows.  Both joins can be split by adaptive execution.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = (rules.filter("host != '' and path is not null")
                  .select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
                  .withColumn("folder", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                        F.max(F.size(F.split("folder", "/"))).alias("folders"))
    sites = pages.select("host", "path").filter("host != ''").distinct().crossJoin(F.broadcast(deepest))
    expanded = (sites.select("host", "path", "folders", F.explode(F.expr(
                        r"transform(sequence(1, least(labels, size(split(host, '\\.')))), k -> substring_index(host, '.', -k))"
                    )).alias("domain"))
                .select("host", "path", "domain", F.explode(F.expr(
                    "transform(sequence(1, least(folders, size(split(path, '/')))), k ->"
                    " if(k = 1, '', concat(substring_index(path, '/', k - 1), '/')))")).alias("lead"))
                .withColumn("digest", _key(F.col("domain"), F.col("lead"))))
    keyed = rules.withColumn("rule_digest", _key(F.col("rule_host"), F.col("folder")))
    fits = ((F.substring("digest", 1, 8) == F.substring("rule_digest", 1, 8)) & (F.col("digest") == F.col("rule_digest"))
            & F.col("path").startswith(F.col("rule_path")))
    rank = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("verdict") == "block")
    best = (expanded.join(keyed, fits).groupBy("host", "path")
                    .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")))
    # the page's own columns stay inside a struct, so none of them can clash with the rule's
    return (pages.select("host", "path", F.struct("*").alias("page")).join(best, ["host", "path"], "left")
                 .select("page.*", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
