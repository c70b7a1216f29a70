"""Find the licence of every file: its own header first, else that of the nearest folder.

Everything here is built from Spark SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.session import shared_dir


def _standard_texts() -> list[tuple[str, str]]:
    """Full licence texts, standard file headers, and the first paragraph of each header."""
    texts = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        name, text = path.stem.removesuffix(".header"), path.read_text(encoding="utf-8")
        texts.append((name, text))
        if path.stem.endswith(".header") and "\n\n" in text:
            texts.append((name, text.split("\n\n")[0]))
    return texts


#: What texts call the licences when they only refer to them.
CALLED = [
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"), ("AGPL-3.0", "the AGPL v3"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "the Creative Commons Attribution 4.0 International License"),
    ("GPL-2.0", "the GNU General Public License, version 2"), ("GPL-2.0", "the GPL v2"),
    ("GPL-3.0", "the GNU General Public License, version 3"), ("GPL-3.0", "the GPL v3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"), ("LGPL-2.1", "the LGPL v2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"), ("LGPL-3.0", "the LGPL v3"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the MPL 2.0"),
]
#: Licence names and the texts that stand for them: short statements, headers and full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is free software under the GNU General Public License, version 2"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("proprietary", "All rights reserved"),
    *((name, f"Distributed under the terms of {called}") for name, called in CALLED),
    *_standard_texts(),
]
#: Least cosine similarity of a passage to a template.
LEAST_COSINE = 0.7
#: Names of files that speak for their folder and everything below it.
FOLDER_FILES = r"(?i)^(licen[cs]e|copying|notice)([.].*)?$"

# "GPLv3" and "GPL v3" are the same terms
_TERMS = "filter(split(regexp_replace(lower(line), 'gplv(?=[0-9])', 'gpl v'), '[^a-z0-9.]+|[.]+($|[^a-z0-9])'), t -> t != '')"
# every template has one of these, full texts many times; abbreviations also speak of a licence without the word
_WORTH_A_LOOK = r"(?i)licen[cs]e|copyright|rights reserved|permission is hereby|redistribution and use|gpl|\bcc[ -]?(by|0)|\bmpl\b"
_DECLARED = r"SPDX-License-Identifier:[ \t]*[(]*([A-Za-z0-9.+-]+(?:[ ()]+(?:AND|OR|WITH)[ ()]+[A-Za-z0-9.+-]+)*)"

# Passages of a text by size.  Comment marks are no terms, so a line of marks alone ends a paragraph.
_LINES = r"split(text, '\n')"
_PARAGRAPHS = r"transform(split(text, '\n[^\\p{L}\\p{N}\n]*(?=\n)'), p -> regexp_replace(p, '\n[^\\p{L}\\p{N}\n]*', ' '))"
_SENTENCES = r"flatten(transform(concat(%s, %s), l -> split(l, '(?<=[.;!?])\\s+')))" % (_LINES, _PARAGRAPHS)
_HEADER = r"""case when text rlike '^\\s*(/[*]|<!--)' then regexp_extract(text, '(?s)^\\s*(/[*].*?[*]/|<!--.*?-->)', 1)
    else array_join(slice(split(text, '\n'), 1, cast(coalesce(nullif(array_position(
        transform(split(text, '\n'), l -> l rlike '^\\s*(//|#|--|;|%|$)'), false), 0) - 1, size(split(text, '\n'))) as int)), '\n') end"""


def _weighted(lines: DataFrame, keys: Sequence[str], idf: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights of the terms of each passage, with damped counts.

    Damping keeps long texts from being alike only because they repeat common words.
    """
    terms = lines.select(*keys, F.explode(F.expr(_TERMS)).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    raw = terms.join(idf, "term").withColumn("weight", (F.log("tf") + 1) * F.col("idf"))
    norms = raw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return raw.join(norms, list(keys)).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Add ``license``, ``similarity`` and ``found_in`` to every file.

    ``files`` has ``path`` (with ``/`` between folders) and ``text``.  Lines, sentences,
    paragraphs, the header comment and the whole text are compared with the templates as
    sparse TF-IDF vectors if they speak of a licence; the most similar template counts from
    ``least_cosine`` on.  An SPDX tag decides first, then the largest passage that matches,
    and reserved rights count only without a named licence.  A file with no match takes the licence of the
    nearest folder above it that has a file called like LICENSE with one.  ``found_in`` is
    that folder (empty for the top one), or null if the file's own text decides.  Without
    any licence all three are null.  A null path or text has none; files that repeat a path
    share the best match.

    Equal passages are compared once, however many files hold them, and folders inherit before
    files do, so a crowded folder costs one row.
    """
    spark = files.sparkSession
    shared_dir(spark)
    sized = F.array(*[F.struct(F.lit(size).alias("size"), F.expr(passages).alias("passages")) for size, passages in enumerate(
        (f"concat({_LINES}, {_SENTENCES})", f"concat({_PARAGRAPHS}, array({_HEADER}))", "array(text)"))])
    speaking_of = files.filter("path is not null").filter(F.col("text").rlike(_WORTH_A_LOOK)).select("path", "text")
    held = (speaking_of.select("path", F.inline(sized))
                       .select("path", "size", F.explode(F.expr(f"array_distinct(filter(passages, l -> l rlike r'{_WORTH_A_LOOK}'))")).alias("line"))
                       .withColumn("key", F.xxhash64("line"))
                       .groupBy("path", "key").agg(F.max("size").alias("size"), F.any_value("line").alias("line")).checkpoint())
    declared = speaking_of.select("path", F.regexp_extract("text", _DECLARED, 1).alias("license")).filter("license != ''")
    # a term's row carries the key of its passage, not the passage
    lines = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.any_value("line").alias("line"))
    known = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("line"))
        for i, (name, text) in enumerate(templates)))))
    corpus = lines.select("n", "line").union(known.select(F.lit(1).alias("n"), "line"))
    total = corpus.agg(F.sum("n").alias("total"))
    idf = (corpus.select("n", F.explode(F.array_distinct(F.expr(_TERMS))).alias("term")).groupBy("term").agg(F.sum("n").alias("df"))
                .join(F.broadcast(total)).select("term", (F.log((F.col("total") + 1) / (F.col("df") + 1)) + 1).alias("idf")))
    ours = _weighted(lines, ["key"], idf)
    theirs = _weighted(known, ["template", "license"], idf).withColumnRenamed("weight", "other")
    best = (ours.join(theirs, "term").groupBy("key", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
                .filter(F.col("cosine") >= least_cosine)
                .groupBy("key").agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", -F.col("template"))).alias("best")))
    found = held.select("path", "key", "size").join(best, "key").select("path", "best", F.when(F.col("best.license") == "proprietary", -1).otherwise(F.col("size")).alias("size"))
    tagged = declared.select("path", F.struct("license", F.lit(1.0).alias("cosine")).alias("best"), F.lit(3).alias("size"))
    own = (found.union(tagged).groupBy("path")
                .agg(F.max_by("best", F.struct("size", "best.cosine", "best.license")).alias("own")).checkpoint())

    folder, name = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    speaking = (own.filter(name.rlike(FOLDER_FILES)).groupBy(folder.alias("above"))
                   .agg(F.max_by("own", F.struct("own.cosine", "own.license")).alias("theirs")))
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    ancestors = folders.select("folder", F.explode(F.expr(
        "array_distinct(transform(sequence(0, size(split(folder, '/'))), k -> substring_index(folder, '/', k)))")).alias("above"))
    inherited = (ancestors.join(speaking, "above").groupBy("folder")
                          .agg(F.max_by(F.struct("above", "theirs"), F.length("above")).alias("from")))
    # a file's own columns stay inside a struct, so none of them can clash with the licence's
    return (files.select("path", folder.alias("folder"), F.struct(files.drop("license", "similarity", "found_in")["*"]).alias("file"))
                 .join(own, "path", "left").join(inherited, "folder", "left")
                 .select("file.*",
                         F.coalesce("own.license", "from.theirs.license").alias("license"),
                         F.round(F.coalesce("own.cosine", "from.theirs.cosine"), 6).alias("similarity"),
                         F.when(F.col("own").isNull(), F.col("from.above")).alias("found_in")))
