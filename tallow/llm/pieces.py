"""Encode texts to subword pieces and decode them again, with NumPy over whole batches.

The vocabulary file is that of a byte-pair model of the sentencepiece library.  Texts are
cut before each word's leading space, where no piece can reach across, and every distinct
word of a batch is encoded once.  All words are merged side by side: each round finds the
best-ranked neighbour pair of every word, joins it at its leftmost places and closes the
gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.llm.sending import received, send
from tallow.llm.words import in_chunks, span_hashes, text_bytes

_NEVER = np.iinfo(np.int32).max
_SPACE = "▁"


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class PieceModel:
    """Pieces, ranks and joinable pairs of a byte-pair vocabulary file.

    Only models that keep the text as it is are supported: no normalisation besides a
    space put in front, and bytes for unknown characters.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {names[i]: i for i in plain}
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        scores, rank = [model.get_score(i) for i in range(size)], np.full(size, _NEVER, dtype=np.int32)
        for place, i in enumerate(order):
            tied = place and scores[order[place - 1]] == scores[i]
            rank[i] = rank[order[place - 1]] if tied else place
        self.end_id, self.size = model.eos_id(), size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)

        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        pairs, self.steady = {}, np.ones(size, dtype=bool)
        for name, i in ids.items():
            if len(name) == 1:
                self.char_ids[ord(name)] = i
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                    for part in (left, right):  # joining this part first may open a better pair
                        self.steady[part] &= rank[part] < rank[i]
        self.char_ids[ord(" ")] = self.char_ids[ord(_SPACE)]
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_keys, self.pair_ids = keys, np.array([pairs[k] for k in keys.tolist()], dtype=np.int32)
        self.pair_ranks = rank[self.pair_ids]
        self._index()

        texts = [b"" if model.is_control(i) or model.is_unknown(i) else names[i].replace(_SPACE, " ").encode()
                 for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.text_sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_data = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def _index(self) -> None:
        """An open hash table from pair keys to their places, with few slots to try."""
        self.bits = int(np.ceil(np.log2(len(self.pair_keys) * 8 + 8)))
        self.slots, self.tries = np.full(1 << self.bits, -1, dtype=np.int32), 0
        left = np.arange(len(self.pair_keys), dtype=np.int32)
        while len(left):
            at = (self._slot(self.pair_keys[left]) + self.tries) & ((1 << self.bits) - 1)
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            left = left[self.slots[at] != left]
            self.tries += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the pair table, or -1."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -1
        slot = self._slot(keys)
        found = np.full(len(keys), -1, dtype=np.int32)
        open_ = np.arange(len(keys))
        for step in range(self.tries):
            place = self.slots[(slot[open_] + step) & ((1 << self.bits) - 1)]
            used = place >= 0
            open_, place = open_[used], place[used]
            same = self.pair_keys[place] == keys[open_]
            found[open_[same]] = place[same]
            open_ = open_[~same]
            if not len(open_):
                break
        return found

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the symbols of every word as far as pairs allow: ``(symbols, counts)``."""
        word = np.repeat(np.arange(len(counts)), counts)
        place = np.full(len(symbols), -1, dtype=np.int32)
        place[:-1] = self.find_pairs(symbols[:-1], symbols[1:])
        place[:-1][word[1:] != word[:-1]] = -1
        done_symbols, done_words = [], []
        while len(symbols):
            begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[begins, len(symbols)])
            rank = np.where(place >= 0, self.pair_ranks[place], _NEVER)
            best = np.minimum.reduceat(rank, begins)
            ended = np.repeat(best == _NEVER, sizes)
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            at = self._leftmost(np.flatnonzero((rank == np.repeat(best, sizes)) & ~ended), symbols, word, place)
            symbols[at] = self.pair_ids[place[at]]
            stay = ~ended
            stay[at + 1] = False
            fresh = np.cumsum(stay)[at] - 1
            symbols, word, place = symbols[stay], word[stay], place[stay]
            # only pairs with a joined symbol are new
            fresh = np.union1d(fresh, np.maximum(fresh - 1, 0))
            place[fresh] = -1
            fresh = fresh[fresh + 1 < len(symbols)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            place[fresh] = self.find_pairs(symbols[fresh], symbols[fresh + 1])
        symbols, word = np.concatenate([*done_symbols, symbols[:0]]), np.concatenate([*done_words, word[:0]])
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(counts))

    def _leftmost(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The best pairs that one round may join, as if joined one by one from the left.

        Of pairs that overlap it takes every second one.  Where a joined symbol makes a
        better pair with its neighbour, that pair comes next, so the word's later ones wait.
        """
        if not len(at):
            return at
        run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        joined = self.pair_ids[place[at]]
        opens = np.zeros(len(at), dtype=bool)
        for side in (-1, 2):
            near = np.clip(at + side, 0, len(symbols) - 1)
            test = np.flatnonzero(~self.steady[joined] & (near == at + side) & (word[near] == word[at]))
            other = symbols[near[test]]
            if side < 0:
                chained = (test > 0) & (at[test - 1] == at[test] - 2)
                other = np.where(chained, joined[test - 1], other)
                found = self.find_pairs(other, joined[test])
            else:
                found = self.find_pairs(joined[test], other)
            better = np.where(found >= 0, self.pair_ranks[found], _NEVER) < self.pair_ranks[place[at[test]]]
            opens[test[better]] = True
        before = np.cumsum(opens) - opens
        first = np.flatnonzero(np.r_[True, word[at[1:]] != word[at[:-1]]])
        return at[before == np.repeat(before[first], np.diff(np.r_[first, len(at)]))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text and their bounds; a null or empty text has none."""
        texts = pc.replace_substring(texts.fill_null(""), _SPACE, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        edges = bounds[:-1][np.diff(bounds) > 0]
        cut[edges] = True
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)]
        _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        own = data[ragged(starts[first], (ends - starts)[first])]
        chars = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        leading = np.r_[0, np.cumsum((own & 0xC0) != 0x80)]
        limits = leading[np.r_[0, np.cumsum((ends - starts)[first])]]
        symbols = self.char_ids[chars]
        symbols = np.where(symbols < 0, -1 - chars.astype(np.int32), symbols).astype(np.int32)
        symbols, counts = self.merge(symbols, np.diff(limits))
        symbols, counts = self._spell_unknown(symbols, counts)
        begins = np.cumsum(counts) - counts
        ids = symbols[ragged(begins[which], counts[which])]
        sums = np.r_[0, np.cumsum(counts[which])]
        return ids, sums[np.searchsorted(starts, bounds)]

    def _spell_unknown(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, counts
        spelled = [chr(-1 - int(s)).encode() for s in symbols[unknown]]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[unknown] = [len(s) for s in spelled]
        out = np.repeat(symbols, sizes)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        word = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(word, weights=sizes, minlength=len(counts)).astype(np.int64)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of every id list; the space put in front on encoding is dropped."""
        codecs.register_error("each-bad-byte", _each_bad_byte)
        sizes = self.text_sizes[ids]
        data = self.text_data[ragged(self.text_starts[ids], sizes)].tobytes()
        limits = np.r_[0, np.cumsum(sizes)][bounds].tolist()
        return [data[a + (data[a:a + 1] == b" "):b].decode("utf-8", "each-bad-byte") if b > a else ""
                for a, b in zip(limits[:-1], limits[1:])]


_LOADED: dict[str, PieceModel] = {}


def load_model(path: str) -> PieceModel:
    """The model of a vocabulary file, read once per process."""
    if path not in _LOADED:
        _LOADED[path] = PieceModel(path)
    return _LOADED[path]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encode(batches: Iterator[pa.RecordBatch], model, names: list[str], end: bool, decoded: str | None) -> Iterator[pa.RecordBatch]:
    model = received(model)
    for batch in batches:
        for chunk in in_chunks(batch):
            ids, bounds = model.encode(chunk.column("text"))
            if end:
                ids = np.insert(ids, bounds[1:], model.end_id)
                bounds = bounds + np.arange(len(bounds))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            more = {"ids": lists} | ({decoded: pa.array(model.decode(ids, bounds), pa.string())} if decoded else {})
            yield pa.RecordBatch.from_arrays([*(chunk.column(n) for n in names), *more.values()], [*names, *more])


def encode_documents(documents: DataFrame, model_path: str | None = None, end: bool = True,
                     decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``, followed by the end id if ``end``.

    All rows and columns stay; an own column ``ids`` is replaced.  A null or empty text has
    no pieces, so only the end id.  ``decoded`` names a further column for the text that the ids
    stand for (see `decode_documents`), decoded in the same step.  The vocabulary goes to the executors as a broadcast of
    a few MB, so only the driver needs the file.
    """
    documents = documents.drop("ids", *([decoded] if decoded else [])).withColumn("text", F.col("text").cast("string"))
    model = send(documents.sparkSession, load_model(model_path or default_model_path()))
    more = [T.StructField("ids", T.ArrayType(T.IntegerType(), False)), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    return documents.mapInArrow(partial(_encode, model=model, names=documents.columns, end=end, decoded=decoded),
                                T.StructType([*documents.schema.fields, *more]))


def _decode(batches: Iterator[pa.RecordBatch], model, names: list[str], out: str) -> Iterator[pa.RecordBatch]:
    model = received(model)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            lists = rows.column("ids")
            bounds = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
            texts = model.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(texts, pa.string())], [*names, out])


def decode_documents(encoded: DataFrame, model_path: str | None = None, out: str = "decoded") -> DataFrame:
    """Add the text of ``ids`` as column ``out``; a null list gives an empty text.

    Control ids have no text, and bytes that aren't UTF-8 become U+FFFD.
    """
    encoded = encoded.drop(out)
    model = send(encoded.sparkSession, load_model(model_path or default_model_path()))
    schema = T.StructType([*encoded.schema.fields, T.StructField(out, T.StringType())])
    return encoded.mapInArrow(partial(_decode, model=model, names=encoded.columns, out=out), schema)
