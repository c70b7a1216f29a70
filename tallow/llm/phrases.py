"""Phrases whose words stand together far more often than apart, by language.

The texts are read once and kept as word codes, block by block, each block with a vocabulary of its own.
Frequent words get a number, and the numbers of two or three neighbouring words are packed into one key.
Keys are counted in quotient filters: an invertible permutation spreads them evenly, the upper part of a key
(the quotient) is kept as its place in the filter and the lower part (the remainder) in full, so that every
key can be read back and no count is an estimate.  Filters of the same range of quotients are merged by
merging their sorted slots; a phrase that is very common takes one slot in each of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.llm.words import in_chunks, mix, span_hashes, span_texts, text_bytes
from tallow.operators.ranking import ordered_positions, top_n_per_group
from tallow.session import scratch_path

#: Bytes that end a piece of text; no phrase goes across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Text in one block.
BLOCK_BYTES = 1 << 22
#: Keys that a task gathers before it writes filters, and keys in one range of quotients.
GATHERED = 1 << 21
UNKNOWN_LANGUAGE = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_OUTSIDE, _ENDS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_ENDS[list(PIECE_ENDS)] = True
_OUTSIDE[list(PIECE_ENDS + b" \t")] = True


def word_codes(languages: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """The texts as codes of their words, with a 0 between pieces, and what the codes from 1 on mean."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_OUTSIDE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(bounds, starts, side="right") - 1
    coded = languages.fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    language = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64)[text]
    _, first, codes, counts = np.unique(mix(span_hashes(data, starts, ends) + language, 3),
                                        return_index=True, return_inverse=True, return_counts=True)
    piece = np.r_[0, np.cumsum(_ENDS[data])][starts] + text
    breaks = np.flatnonzero(piece[1:] != piece[:-1]) + 1
    codes = np.insert(codes.astype(np.uint32) + np.uint32(1), breaks, 0)
    words = span_texts(data, starts[first], ends[first])
    return codes, pa.RecordBatch.from_arrays(
        [coded.dictionary.take(pa.array(language[first].astype(np.int64))), words.cast(pa.string()),
         pa.array(counts, pa.int64())], ["lang", "word", "n"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in in_chunks(batch, limit=BLOCK_BYTES):
            codes, known = word_codes(chunk.column("lang"), chunk.column("text"))
            small = codes.astype(np.uint16 if known.num_rows < 1 << 16 else np.uint32)
            entries = pa.StructArray.from_arrays(known.columns, names=known.schema.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([small.itemsize], pa.int32()),
                 pa.array([small.tobytes()], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries)],
                ["block", "width", "codes", "words"])


@dataclass(frozen=True)
class Keys:
    """Up to three word numbers of ``bits`` bits as a key of a quotient and a remainder."""

    bits: int

    def pack(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high, low = a.astype(np.uint64), (b.astype(np.uint64) << np.uint64(self.bits)) | c.astype(np.uint64)
        low = low ^ self._scramble(high, 2)
        return high ^ self._scramble(low, 1), low

    def unpack(self, quotient: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        high = quotient ^ self._scramble(remainder, 1)
        low = remainder ^ self._scramble(high, 2)
        return high, low >> np.uint64(self.bits), low & np.uint64((1 << self.bits) - 1)

    def _scramble(self, half: np.ndarray, times: int) -> np.ndarray:
        return mix(half, 10 + times) & np.uint64((1 << self.bits * times) - 1)


def summed(quotient: np.ndarray, remainder: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder, n = quotient[order], remainder[order], n[order]
    first = np.flatnonzero(np.r_[True, (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])][:len(order)])
    return quotient[first], remainder[first], np.add.reduceat(n, first) if len(first) else n


def write_filter(quotient: np.ndarray, remainder: np.ndarray, n: np.ndarray, start: int, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """Pack sorted slots: one bit for each slot and each quotient passed, remainders, counts, and counts over 254."""
    places = np.zeros(int(quotient[-1]) - start + len(quotient) + 1, dtype=np.uint8)
    places[(quotient.astype(np.int64) - start) + np.arange(len(quotient))] = 1
    kept = remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8]
    return (np.packbits(places).tobytes(), kept.tobytes(), np.minimum(n, 255).astype(np.uint8).tobytes(),
            n[n >= 255].astype("<i8").tobytes())


def read_filter(places: bytes, remainders: bytes, counts: bytes, large: bytes, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted slots of a filter: quotients, remainders and counts."""
    n = np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(large, dtype="<i8")
    taken = np.flatnonzero(np.unpackbits(np.frombuffer(places, dtype=np.uint8)))
    padded = np.zeros((len(n), 8), dtype=np.uint8)
    if len(n):
        padded[:, :len(remainders) // len(n)] = np.frombuffer(remainders, dtype=np.uint8).reshape(len(n), -1)
    return (taken - np.arange(len(n)) + start).astype(np.uint64), padded.view("<u8").ravel(), n


def _range_starts(keys: Keys, ranges: int) -> np.ndarray:
    """The first quotient of each range."""
    return np.array([(i << keys.bits) // ranges for i in range(ranges)], dtype=np.uint64)


def _count(batches: Iterator[pa.RecordBatch], keys: Keys, ranges: int) -> Iterator[pa.RecordBatch]:
    """Filters of the two- and three-word phrases of some blocks, one for each range of quotients."""
    starts = _range_starts(keys, ranges)
    held, size = [], 0

    def filters() -> pa.RecordBatch:
        quotient, remainder, n = summed(*(np.concatenate([h[i] for h in held]) for i in range(3)))
        cuts = np.r_[np.searchsorted(quotient, starts), len(quotient)]
        rows = [(part, *write_filter(quotient[a:b], remainder[a:b], n[a:b], int(starts[part]), 2 * keys.bits))
                for part, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
        kinds = (pa.int32(), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(5)],
                                          ["part", "places", "remainders", "counts", "large"])

    for batch in batches:
        for width, codes, known in zip(*(batch.column(c) for c in ("width", "codes", "known"))):
            codes = np.frombuffer(codes.as_buffer(), dtype=np.uint16 if width.as_py() == 2 else np.uint32)
            known = known.values.to_numpy()
            number = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.uint64)
            number[known >> 32] = known & 0xFFFFFFFF
            words = number[codes]
            pairs = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
            triples = pairs[:-1][np.diff(pairs) == 1]
            quotient, remainder = keys.pack(np.r_[np.zeros(len(pairs), np.uint64), words[triples]],
                                            words[np.r_[pairs, triples + 1]], words[np.r_[pairs + 1, triples + 2]])
            held.append((quotient, remainder, np.ones(len(quotient), np.int64)))
            size += len(quotient)
            if size >= GATHERED:
                yield filters()
                held, size = [], 0
    if size:
        yield filters()


def _merge(key: tuple, filters: pa.Table, keys: Keys, ranges: int, least: int) -> pa.Table:
    start = int(_range_starts(keys, ranges)[key[0].as_py()])
    slots = [read_filter(*(x.as_py() for x in row), start)
             for row in zip(*(filters.column(c) for c in ("places", "remainders", "counts", "large")))]
    quotient, remainder, n = summed(*(np.concatenate([s[i] for s in slots]) for i in range(3)))
    often = n >= least
    words = keys.unpack(quotient[often], remainder[often])
    return pa.table([*(pa.array(w.astype(np.int64)) for w in words), pa.array(n[often])], names=["first", "second", "third", "a"])


def _phrase_counts(blocks: DataFrame, numbers: DataFrame, vocabulary: int, words: int, least: int) -> DataFrame:
    """``(first, second, third, a)`` of every phrase of numbered words with ``least`` occurrences; ``first`` is 0 for two."""
    keys, ranges = Keys(max(vocabulary.bit_length(), 1)), max(1, 2 * words // GATHERED)
    if keys.bits > 31:
        raise ValueError(f"{vocabulary} frequent words are more than keys can hold; raise the least number of occurrences")
    listed = blocks.select("block", F.posexplode("words").alias("place", "w")).select("block", "place", "w.lang", "w.word")
    code = F.shiftleft(F.col("place").cast("long") + 1, 32) + F.col("number")
    known = (listed.join(numbers.select("lang", "word", "number"), ["lang", "word"])
                   .groupBy("block").agg(F.collect_list(code).alias("known")))
    return (blocks.select("block", "width", "codes").join(known, "block").select("width", "codes", "known")
                  .mapInArrow(partial(_count, keys=keys, ranges=ranges),
                              "part int, places binary, remainders binary, counts binary, large binary")
                  .groupBy("part").applyInArrow(lambda part, filters: _merge(part, filters, keys, ranges, least),
                                                "first long, second long, third long, a long"))


def collocations(documents: DataFrame, top: int = 2000, least: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, best first.

    ``documents`` has ``lang`` (null: ``und``) and ``text``; A-Z are folded, and phrases don't go across
    ``.,;:!?`` or line ends.  A phrase with ``a`` occurrences, ``least`` or more, is cut into a first part with
    ``l`` and a rest with ``r`` occurrences; its score is a * a / (l * r) in millionths, rounded down, at the cut
    that gives the lowest (the earliest of equal ones).  A phrase of two words is left out when one of three words
    holds it and has at least ``absorbed_percent`` percent of its occurrences.  Returns ``lang, rank, phrase, a, l,
    r, n, score``, where ``n`` counts all words of the language.  Null and empty texts have no words, repeated rows
    count again, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "word-codes")
    (documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
              .mapInArrow(_blocks, "block long, width int, codes binary, words array<struct<lang: string, word: string, n: long>>")
              .write.parquet(path))
    blocks = spark.read.parquet(path)
    counted = (blocks.select(F.explode("words").alias("w")).groupBy("w.lang", "w.word").agg(F.sum("w.n").alias("n"))
                     .checkpoint())
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    numbers = ordered_positions(counted.filter(F.col("n") >= least), ["lang", "word"], out="number").checkpoint()
    vocabulary, words = numbers.count(), counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = _phrase_counts(blocks, numbers, vocabulary, words, least).checkpoint()

    def part(name: str) -> DataFrame:
        return numbers.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    pairs = found.filter("first = 0").select("second", "third", "a")
    triples = found.filter("first > 0")
    heads = pairs.select(F.col("second").alias("first"), F.col("third").alias("second"), F.col("a").alias("head_n"))
    tails = pairs.select("second", "third", F.col("a").alias("tail_n"))
    score = "cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) * 1000000 div (cast({} as decimal(19, 0)) * cast({} as decimal(19, 0)))"
    cuts = [F.struct(F.expr(score.format(l, r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate((("first_n", "tail_n"), ("head_n", "third_n")), 1)]
    long = (triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
                   .join(part("first"), "first").join(part("second"), "second").join(part("third"), "third")
                   .select(F.col("first").alias("word"), F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                           "a", F.least(*cuts).alias("cut")))
    holders = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy("first", "second").agg(
        F.max("a").alias("held")).select(F.col("first").alias("second"), F.col("second").alias("third"), "held")
    short = (pairs.join(holders, ["second", "third"], "left")
                  .filter(F.coalesce(F.col("held"), F.lit(0)) * 100 < F.col("a") * absorbed_percent)
                  .join(part("second"), "second").join(part("third"), "third")
                  .select(F.col("second").alias("word"), F.concat_ws(" ", "second_word", "third_word").alias("phrase"), "a",
                          F.struct(F.expr(score.format("second_n", "third_n")).alias("score"), F.lit(1).alias("k"),
                                   F.col("second_n").alias("l"), F.col("third_n").alias("r")).alias("cut")))
    language = numbers.select(F.col("number").alias("word"), "lang")
    scored = long.union(short).join(language, "word").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_n_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")
