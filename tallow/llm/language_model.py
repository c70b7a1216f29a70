"""Score texts with a language model that mixes the opinions of many small bit predictors.

Every word that training texts use again has a code of a few bits, and one code stands for all
other words.  The code is predicted, bit by bit, from the words before it: each predictor knows
how often a one followed its context in the training texts.  Words of one code are told apart by
their counts; other words are spelled, bit by bit, from the characters before.  A logistic mixer
with a weight set for each situation joins the predictors, and a table corrects what the mixer
gets wrong on average.  The sum over all bits is the text's cost, so bits per byte follow from it.

The counts of word contexts grow with the corpus.  They are dealt over tasks by context, and a
task scores the words whose contexts it has counted.  The few contexts that are too common for one
task are counted beforehand, in one table that all tasks get.  A spelling doesn't depend on other
words, so each different word is spelled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.llm.pieces import ragged
from tallow.llm.sending import received, send
from tallow.llm.words import Words, in_chunks, mix, span_hashes, split_words, text_bytes
from tallow.session import shared_dir

#: Characters that each spelling predictor sees, and the number of its table's slots as a power
#: of two.  The last one sees the whole word so far.
SPELLING = ((1, 16), (2, 17), (3, 18), (4, 19), (6, 19), (0, 21))
#: Words from which the spelling mixer gets its first weights, before it learns from all that are spelled.
MIXER_WORDS = 40_000
#: Words with a code, at most.  Every task holds them; others are spelled, and looked up by a join.
FREQUENT_WORDS = 1 << 20
#: Different words that one task counts into its spelling tables.
WORDS_PER_TABLE = 500_000
#: Words of running text whose contexts one task counts and scores, on average.
WORDS_PER_SHARE = 1_000_000
#: Uses within a megabyte of text from which a context may be too common for one share.
BUSY_CONTEXT = 16

_CODE_BITS = 12
_CLASS_BITS = 5
_END, _START = np.uint64(1), np.uint64(2)
_SLICE = 1 << 15
_LEVELS = 48
_INERTIA = 1000


def _blocks(rows: int) -> Iterator[slice]:
    """Runs of rows whose columns fit into a processor's cache."""
    return (slice(start, start + (1 << 15)) for start in range(0, rows, 1 << 15))


class GatedMixer:
    """Joins log odds by weights that depend on a gate, then corrects the outcome."""

    def __init__(self, gates: int, inputs: int) -> None:
        self.weights = np.full((gates, inputs), 0.3, dtype=np.float32)
        self.corrected = self._squash((np.arange(_LEVELS + 1) - _LEVELS / 2) / 2).astype(np.float32)

    @staticmethod
    def _squash(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -20, 20)))

    @staticmethod
    def _level(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip(x * 2 + _LEVELS / 2, 0, _LEVELS - 0.001)
        level = x.astype(np.int32)
        return level, x - level.astype(np.float32)

    def _joined(self, gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", odds, self.weights[gate])

    def learn(self, gate: np.ndarray, odds: np.ndarray, bit: np.ndarray, step: float = 0.005, batch: int = 512) -> None:
        """Fit the weights online, then the correction table."""
        for rate in (step, step / 4):
            for begin in range(0, len(bit), batch):
                part = slice(begin, begin + batch)
                error = bit[part] - self._squash(self._joined(gate[part], odds[part]))
                open_gate = (np.arange(len(self.weights))[:, None] == gate[part]).astype(np.float32)
                change = open_gate @ (error[:, None] * odds[part]).astype(np.float32)
                times = open_gate.sum(axis=1)[:, None]
                self.weights += rate * change / np.sqrt(np.maximum(times, 1)).astype(np.float32)
        level, share = self._level(self._joined(gate, odds))
        hits, ones = np.zeros(_LEVELS + 1), np.zeros(_LEVELS + 1)
        for side, weight in ((0, 1 - share), (1, share)):
            hits += np.bincount(level + side, weights=weight, minlength=_LEVELS + 1)
            ones += np.bincount(level + side, weights=weight * bit, minlength=_LEVELS + 1)
        self.corrected = ((ones + 20 * self.corrected) / (hits + 20)).astype(np.float32)

    def sums(self, gate: np.ndarray, odds: np.ndarray, ones: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What ``move`` needs to know of some bits: per gate the slope and the curvature, then the levels' hits and ones.

        Each row stands for ``times`` bits, of which ``ones`` are set.  The sums of several parts can be added.
        """
        order = np.argsort(gate.astype(np.uint8), kind="stable")
        gate, odds, ones, times = gate[order], odds[order], ones[order], times[order]
        x, width = self._joined(gate, odds), odds.shape[1]
        one = self._squash(x)
        error, curve = (ones - times * one).astype(np.float32), (times * one * (1 - one)).astype(np.float32)
        edges = np.searchsorted(gate, np.arange(len(self.weights) + 1))
        slopes = np.zeros((len(self.weights), width, width + 1))
        for g in np.flatnonzero(np.diff(edges)):
            part = slice(edges[g], edges[g + 1])
            slopes[g, :, 0] = odds[part].T @ error[part]
            slopes[g, :, 1:] = odds[part].T @ (odds[part] * curve[part, None])
        level, share = self._level(x)
        levels = [np.bincount(level, (1 - share) * n, _LEVELS + 1) + np.bincount(level + 1, share * n, _LEVELS + 1) for n in (times, ones)]
        return np.concatenate([slopes.ravel(), *levels])

    @property
    def sums_size(self) -> int:
        return self.weights.size * (self.weights.shape[1] + 1) + 2 * (_LEVELS + 1)

    def move(self, sums: np.ndarray, start: np.ndarray | None = None) -> None:
        """Take one Newton step for all bits that were summed, and correct the outcome by how often they were ones.

        Few bits move the weights little, and not far from ``start``, if given.
        """
        gates, width = self.weights.shape
        slopes, (hits, ones) = sums[:-2 * (_LEVELS + 1)].reshape(gates, width, width + 1), sums[-2 * (_LEVELS + 1):].reshape(2, -1)
        away = 0 if start is None else self.weights - start
        change = np.linalg.solve(slopes[:, :, 1:] + _INERTIA * np.eye(width), (slopes[:, :, 0] - _INERTIA * away)[:, :, None])[:, :, 0]
        self.weights += np.clip(change, -0.5, 0.5).astype(np.float32)
        plain = self._squash((np.arange(_LEVELS + 1) - _LEVELS / 2) / 2)
        self.corrected = ((ones + 20 * plain) / (hits + 20)).astype(np.float32)

    def fit(self, gate: np.ndarray, odds: np.ndarray, bit: np.ndarray, times: np.ndarray, steps: int = 8) -> None:
        """Fit the weights and the correction to all bits at once.

        Bits with the same gate and the same odds, rounded, are counted together, so a step reads few rows.
        """
        cell, size = np.empty(len(bit), dtype=np.int64), len(self.weights) << (4 * odds.shape[1])
        for part in _blocks(len(bit)):
            cell[part] = gate[part]
            for column in odds[part].T:
                cell[part] = cell[part] << 4 | (np.clip(column, -7.4, 7.4) + np.float32(7.5)).astype(np.int64)
        hits, ones = np.bincount(cell, times, size), np.bincount(cell, times * bit, size)
        cell = np.flatnonzero(hits)
        rounded = np.stack([(cell >> (4 * k) & 15) - 7 for k in range(odds.shape[1])][::-1], axis=1).astype(np.float32)
        start = self.weights.copy()
        for _ in range(steps):
            self.move(self.sums(cell >> (4 * odds.shape[1]), rounded, ones[cell], hits[cell]), start)

    def cost(self, gate: np.ndarray, odds: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """The log10 probability of every bit."""
        out = np.empty(len(bit), dtype=np.float32)
        for part in _blocks(len(bit)):
            x = self._joined(gate[part], odds[part])
            level, share = self._level(x)
            one = (self._squash(x) + self.corrected[level] * (1 - share) + self.corrected[level + 1] * share) / 2
            out[part] = np.log10(np.clip(np.where(bit[part] == 1, one, 1 - one), 1e-7, 1))
        return out


class Speller:
    """Count tables of all spelling predictors, and a mixer for each bit of a byte."""

    def __init__(self) -> None:
        self.counts = [np.zeros(2 << bits, dtype=np.float32) for _, bits in SPELLING]
        self.mixers = [GatedMixer(8 * len(SPELLING), len(SPELLING)) for _ in range(8)]

    @staticmethod
    def slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each of the eight bit places: the place, the bits, and each predictor's slots."""
        sizes = ends - starts
        at, start = ragged(starts, sizes), np.repeat(starts, sizes)
        hashed, context, seen = [], np.zeros(len(at), dtype=np.uint64), 0
        for reach, _ in SPELLING:
            if not reach:
                hashed.append(span_hashes(data, start, at))
                continue
            for back in range(seen + 1, reach + 1):
                byte = data[np.maximum(at - back, 0)].astype(np.uint64) + np.uint64(1)
                context = context * np.uint64(0x100000001B3) + np.where(at - back >= start, byte, np.uint64(0))
            seen = reach
            hashed.append(mix(context, reach))
        byte = data[at].astype(np.uint64)
        for place in range(8):
            node = (np.uint64(1) << np.uint64(place)) | (byte >> np.uint64(8 - place))
            salt = node * np.uint64(0x9E3779B97F4A7C15)
            yield place, ((byte >> np.uint64(7 - place)) & np.uint64(1)).astype(np.int64), [
                (((h ^ salt) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)
                for h, (_, bits) in zip(hashed, SPELLING)]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        seen = [[] for _ in self.counts]
        for _, bit, slots in self.slots(data, starts, ends):
            for places, slot in zip(seen, slots):
                places.append((slot * 2 + bit).astype(np.int32))
        for table, places in zip(self.counts, seen):
            table += np.bincount(np.concatenate(places), minlength=len(table))

    @staticmethod
    def _opinion(zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A predictor's log odds of a one, and how sure it can be of them.

        The latter tells how often the context was seen, and if it was always followed by the same bit.
        """
        uses = zero + one
        sure = (np.minimum(zero, one) == 0) + 2 * ((uses > 0).astype(np.uint8) + (uses > 1) + (uses > 4))
        return np.log((one + np.float32(0.02)) / (zero + np.float32(0.02))), sure.astype(np.uint8)

    @staticmethod
    def _gated(opinions: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The gates, from how many shorter contexts are known and the longest one's sureness, and all odds."""
        odds, sure = zip(*opinions)
        known = sum((s >= 4).astype(np.int64) for s in sure[:-1])
        return known * 8 + sure[-1], np.stack(odds, axis=1)

    @cached_property
    def _settled(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The opinion on every slot, once all is counted."""
        return [self._opinion(*table.reshape(-1, 2).T) for table in self.counts]

    @cached_property
    def _unread(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The opinion on every slot and bit, as it would be without one use of the slot with that bit."""
        without = np.eye(2, dtype=np.float32)
        return [tuple(part.ravel() for part in self._opinion(*(np.maximum(table.reshape(-1, 2)[:, k, None] - without[k], 0) for k in range(2))))
                for table in self.counts]

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "mixers": self.mixers}

    def _yet_to_come(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[GatedMixer, np.ndarray, np.ndarray, np.ndarray]]:
        """Mixer, gates, odds and bits of counted words, each bit as if it were yet to come."""
        for place, bit, slots in self.slots(data, starts, ends):
            yield self.mixers[place], *self._gated(
                (odds[slot * 2 + bit], sure[slot * 2 + bit]) for (odds, sure), slot in zip(self._unread, slots)), bit

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Give the mixers their first weights."""
        for mixer, gate, odds, bit in self._yet_to_come(data, starts, ends):
            mixer.learn(gate, odds, bit)

    def sums(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What all mixers need to know of some counted words to move their weights."""
        return np.stack([mixer.sums(gate, odds, bit, np.ones(len(bit), np.float32))
                         for mixer, gate, odds, bit in self._yet_to_come(data, starts, ends)])

    def cost(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte range."""
        total = np.zeros(int((ends - starts).sum()))
        for place, bit, slots in self.slots(data, starts, ends):
            total += self.mixers[place].cost(*self._gated(
                (odds[slot], sure[slot]) for (odds, sure), slot in zip(self._settled, slots)), bit)
        begins = np.cumsum(ends - starts) - (ends - starts)
        return np.add.reduceat(total, begins) if len(begins) else total


def _spelled(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes, each word with the space that ends it."""
    words = rows.column("word")
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    data, bounds = text_bytes(pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" "))
    return data, bounds[:-1], bounds[1:]


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words with their uses, and common contexts, which have no ``word``."""
    for batch in batches:
        keys, texts, times, uses = [], [], [], []
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"), lower=True)
            learns = np.repeat(~chunk.column("held_out").to_numpy(zero_copy_only=False), words.counts)
            key, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            sizes = (words.ends - words.starts)[first]
            data = words.data[ragged(words.starts[first], sizes)]
            keys.append(key)
            times.append(np.bincount(which, weights=learns, minlength=len(key)))
            uses.append(np.bincount(which, minlength=len(key)))
            texts.append(pa.Array.from_buffers(pa.large_binary(), len(key), [
                None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), pa.py_buffer(data.tobytes())]))
            common, n = _common_contexts(words)
            keys.append(common)
            times.append(np.zeros(len(n)))
            uses.append(n)
            texts.append(pa.nulls(len(n), pa.large_binary()))
        if keys:
            key, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            add = lambda parts: pa.array(np.bincount(which, weights=np.concatenate(parts), minlength=len(key)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.concat_arrays(texts).take(pa.array(first)).cast(pa.binary()), add(times), add(uses)],
                ["key", "word", "n", "uses"])


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Codes of words that have one; 0 stands for all others."""
    return 1 + (mix(hashes, 7) % np.uint64((1 << _CODE_BITS) - 1)).astype(np.int64)


def _contexts(words: Words) -> tuple[np.ndarray, ...]:
    """For each word and end of text: its text, its hash, the hash of the two words before, the context, and the third word.

    The context stands for the two words before; its last bits depend on the word just before alone.
    """
    sizes = words.counts + 1
    stops = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    word = np.full(len(owner), _END)
    is_word = np.ones(len(owner), dtype=bool)
    is_word[stops - 1] = False
    word[is_word] = words.hashes
    before = np.r_[_START, word[:-1]]
    before[stops - sizes] = _START
    earlier = np.r_[_START, before[:-1]]
    earlier[stops - sizes] = _START
    pair = mix(before ^ mix(earlier, 21), 22)
    third = np.r_[_START, earlier[:-1]]
    third[stops - sizes] = _START
    low = np.uint64((1 << _CLASS_BITS) - 1)
    return owner, word, pair, (pair & ~low | mix(before, 24) & low).astype(np.uint32), mix(third, 26).astype(np.uint16)


def _longer(context: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The key of a context with the third word; the key of a context alone is the context."""
    return np.uint64(1 << 48) | context.astype(np.uint64) << np.uint64(16) | third


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is among sorted keys, and if it is there at all."""
    if not len(keys):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def _common_contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys and uses of contexts, with and without the third word, that a megabyte of text has often."""
    *_, context, third = _contexts(words)
    cell = context >> np.uint32(14)
    often = np.bincount(cell, minlength=1 << 18)[cell] >= BUSY_CONTEXT
    keys, uses = np.unique(np.r_[context[often].astype(np.uint64), _longer(context[often], third[often])], return_counts=True)
    return keys[uses >= BUSY_CONTEXT], uses[uses >= BUSY_CONTEXT]


_SHARED = ["share", "block", "texts", "contexts", "thirds", "codes"]


def _deal(batches: Iterator[pa.RecordBatch], shares: int, frequent) -> Iterator[pa.RecordBatch]:
    """Pack the contexts of a few megabytes of text by share, and one row with the texts' keys.

    Uses of a busy context are dealt by the third word, or by text if they are busy even with that.
    """
    coded, *_, busy = received(frequent)
    for batch in batches:
        for block in in_chunks(batch, limit=8 << 20):
            parts, texts = [], 0
            keys = block.column("text_key").to_numpy().view(np.uint64)
            for chunk in in_chunks(block):
                learns = ~chunk.column("held_out").to_numpy(zero_copy_only=False)
                owner, word, pair, context, third = _contexts(split_words(chunk.column("text"), lower=True))
                spread = np.flatnonzero(_find(busy, context.astype(np.uint64))[1])
                whole = _find(busy, _longer(context[spread], third[spread]))[1]
                pair[spread] ^= np.where(whole, keys[owner[spread] + texts], mix(third[spread].astype(np.uint64), 27))
                share = (mix(pair, 23) % np.uint64(shares)).astype(np.int32)
                code = np.where(_find(coded, word)[1], _codes(word), 0) * 2 + learns[owner]
                parts.append((share, (owner + texts).astype(np.uint32), context, third, code.astype(np.uint16)))
                texts += chunk.num_rows
            share, *columns = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(share, kind="stable")
            share, columns = share[order], [column[order] for column in columns]
            starts = np.flatnonzero(np.r_[True, share[1:] != share[:-1]])
            stops = np.r_[starts[1:], len(share)]
            name = int(mix(keys + np.arange(len(keys), dtype=np.uint64), 25).sum(dtype=np.uint64).view(np.int64))
            packed = [[column[a:b].tobytes() for a, b in zip(starts, stops)] for column in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[share[starts], name % shares].astype(np.int32)), pa.array([name] * (len(starts) + 1), pa.int64()),
                 pa.array([*packed[0], keys.tobytes()], pa.binary()), *(pa.array([*p, None], pa.binary()) for p in packed[1:])], _SHARED)


def _order(key: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """What sorts the keys, which end with a code, and with how many bits of it each starts to differ from the one before."""
    order = slice(None) if (key[1:] >= key[:-1]).all() else np.argsort(key).astype(np.int32)
    key = key[order]
    differs, depth = key[1:] ^ key[:-1], np.zeros(len(key), dtype=np.uint8)
    for bits in range(_CODE_BITS + 1):
        depth[1:] += differs < np.uint64(1 << (_CODE_BITS - bits))
    return order, depth


def _seen(order: np.ndarray | slice, depth: np.ndarray, taught: np.ndarray, own: np.ndarray,
          known: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
    """How often other training words had the same context and first bits of the code, from no bit on.

    ``order`` and ``depth`` are those of contexts with codes, and ``taught`` counts the training words of each row.
    ``known`` gives rows whose context isn't counted here, their codes, and the counts of all codes after it.
    """
    before, (rows, code, at, table) = np.r_[0, np.cumsum(taught[order])].astype(np.int32), known
    for bits in range(_CODE_BITS + 1):
        edges = np.append(np.flatnonzero(depth <= bits), len(depth))
        times = np.empty(len(depth), dtype=np.float32)
        times[order] = np.repeat(np.diff(before[edges]).astype(np.float32), np.diff(edges))
        if len(rows):
            times[rows] = table.reshape(len(table), 1 << bits, -1).sum(axis=2)[at, code >> (_CODE_BITS - bits)]
        times -= own
        yield times


def _context_costs(context: np.ndarray, third: np.ndarray, code: np.ndarray, learns: np.ndarray,
                   classes: np.ndarray, busy: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The log10 probability of each code after its context.

    The predictors see three words before, two, the class of one, and none.  ``classes`` counts the
    codes after each class in all training texts, and ``table`` those after each ``busy`` context; all uses of
    other contexts are here.  What occurs again after the same words costs the same, so it is worked out once.
    """
    key = (context.astype(np.uint64) << np.uint64(16) | third) << np.uint64(_CODE_BITS) | code.astype(np.uint64)
    key, which, times = np.unique(key << np.uint64(1) | learns, return_inverse=True, return_counts=True)
    # a task holds many columns of all its rows, so each is kept as narrow as its values allow
    which, own = which.astype(np.int32), (key & np.uint64(1)).astype(np.uint8)
    times = np.where(own > 0, times, 0).astype(np.int32)
    key >>= np.uint64(1)
    code, wide = (key & np.uint64((1 << _CODE_BITS) - 1)).astype(np.int16), key >> np.uint64(16 + _CODE_BITS)
    near = (wide & np.uint64((1 << _CLASS_BITS) - 1)).astype(np.int32) << _CODE_BITS | code
    tables = [classes, classes.reshape(-1, 1 << _CODE_BITS).sum(axis=0)]
    known = []
    for name in (np.uint64(1 << 48) | key >> np.uint64(_CODE_BITS), wide):
        at, found = _find(busy, name)
        rows = np.flatnonzero(found)
        at, again = np.unique(at[rows], return_inverse=True)
        known.append((rows, code[rows], again, table[at]))
    paths = [_seen(*_order(key), times, own, known[0]),
             _seen(*_order(wide << np.uint64(_CODE_BITS) | code.astype(np.uint64)), times, own, known[1])]
    del key, wide, name, at, found
    inside, total = [next(path) for path in paths], np.zeros(len(code))
    for place in range(_CODE_BITS):
        rest = _CODE_BITS - place - 1
        bit, taken = (code >> rest) & 1, [next(path) for path in paths]
        odds = np.empty((len(code), 4), dtype=np.float32)
        for k in range(2):
            lead = np.log((taken[k] + np.float32(0.02)) / (inside[k] - taken[k] + np.float32(0.02)))
            odds[:, k] = np.where(bit == 1, lead, -lead)
        for k, (counts, at) in enumerate(zip(tables, (near, code)), 2):
            zero, one = counts.reshape(-1, 2, 1 << rest).sum(axis=2).T
            odds[:, k] = np.log((one + 0.4) / (zero + 0.4)).astype(np.float32)[at >> (rest + 1)]
        mixer, gate = GatedMixer(12, 4), (np.minimum(inside[0], 2) * 4 + np.minimum(inside[1], 3)).astype(np.uint8)
        mixer.fit(gate, odds, bit, times)
        total += mixer.cost(gate, odds, bit)
        inside = taken
    return total[which]


def _score_share(rows: pa.Table, counts) -> pa.Table:
    """Sums per text and block; the rows with the texts' keys pass through."""
    rows = rows.sort_by([("block", "ascending")])
    named, rows = rows.filter(pc.is_null(rows["codes"])), rows.filter(pc.is_valid(rows["codes"]))
    texts, contexts, thirds, codes = ([np.frombuffer(v.as_buffer(), dtype=kind) for v in rows[name]]
                              for name, kind in (("texts", np.uint32), ("contexts", np.uint32), ("thirds", np.uint16), ("codes", np.uint16)))
    held, sums = [], []
    if texts:
        code = np.concatenate(codes)
        cost, start = _context_costs(np.concatenate(contexts), np.concatenate(thirds), code >> 1, (code & 1).astype(bool),
                                     *received(counts)), 0
        for text in texts:
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            held.append(text[first].tobytes())
            sums.append(np.add.reduceat(cost[start:start + len(text)], first).astype(np.float32).tobytes())
            start += len(text)
    return pa.table({"block": pa.array([*rows["block"].to_pylist(), *named["block"].to_pylist()], pa.int64()),
                     "texts": pa.array([*held, *named["texts"].to_pylist()], pa.binary()),
                     "costs": pa.array([*sums, *[None] * named.num_rows], pa.binary())})


def _add_shares(rows: pa.Table) -> pa.Table:
    """One row per text of a block; a block that the table holds twice is halved again."""
    names = [np.frombuffer(v.as_buffer(), dtype=np.int64) for v in rows.filter(pc.is_null(rows["costs"]))["texts"]]
    rows = rows.filter(pc.is_valid(rows["costs"]))
    total = np.zeros(len(names[0]))
    for text, cost in zip(rows["texts"], rows["costs"]):
        total += np.bincount(np.frombuffer(text.as_buffer(), dtype=np.uint32), minlength=len(total),
                             weights=np.frombuffer(cost.as_buffer(), dtype=np.float32))
    return pa.table({"text_key": pa.array(names[0]), "cost": pa.array(total / len(names))})


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = Speller()
    for batch in batches:
        for start in range(0, batch.num_rows, 50_000):
            rows = batch.slice(start, 50_000)
            model.count(*_spelled(rows))
    yield from _slices(model.counts)


def _slices(tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    part = 0
    for table in tables:
        pieces = table.reshape(-1, _SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(part, part + len(pieces)), pa.int32()),
                                          pa.array([p.tobytes() for p in pieces], pa.binary())], ["part", "counts"])
        part += len(pieces)


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            values = np.frombuffer(counts.as_buffer(), dtype=np.float32)
            sums[part] = sums[part] + values if part in sums else values.copy()
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                     ["part", "counts"])


def _sum_words(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """What the mixers need to know of the words, as one slice."""
    model, total = received(model), np.zeros(_SLICE)
    for batch in batches:
        for start in range(0, batch.num_rows, 4_000):
            sums = model.sums(*_spelled(batch.slice(start, 4_000))).ravel()
            total[:len(sums)] += sums
    yield from _slices([total.astype(np.float32)])


def _cost_words(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = received(model)
    for batch in batches:
        for start in range(0, batch.num_rows, 4_000):
            rows = batch.slice(start, 4_000)
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("n"), pa.array(model.cost(*_spelled(rows)))],
                                             ["key", "n", "cost"])


_SUMS = "row long, key long, text_key long, doc_id long, held_out boolean, n_words long, known double, base double, cost double, counts binary"


def _add_up(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Per document the sums over frequent words, and a row for each other word it has.

    Rows with ``counts`` hold parts of a table: how often training texts have each code after each class
    of words, then after each busy context.
    """
    keys, base, cost, busy = received(frequent)
    names, row = [column.split()[0] for column in _SUMS.split(", ")], 0
    table = np.zeros(((1 << _CLASS_BITS) + -(-len(busy) // 8) * 8) << _CODE_BITS)
    for batch in batches:
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"), lower=True)
            rows = len(words.counts)
            owner, word, _, context, third = _contexts(words)
            at, found = _find(keys, word)
            learns = ~chunk.column("held_out").to_numpy(zero_copy_only=False)[owner]
            code = np.where(found, _codes(word), 0)
            near = (context & np.uint32((1 << _CLASS_BITS) - 1)).astype(np.int64) << _CODE_BITS | code
            table[:1 << (_CLASS_BITS + _CODE_BITS)] += np.bincount(near[learns], minlength=1 << (_CLASS_BITS + _CODE_BITS))
            place, some = _find(busy, context.astype(np.uint64))
            some = np.flatnonzero(some & learns)
            np.add.at(table, (place[some] + (1 << _CLASS_BITS)) << _CODE_BITS | code[some], 1)
            place, again = _find(busy, _longer(context[some], third[some]))
            np.add.at(table, (place[again] + (1 << _CLASS_BITS)) << _CODE_BITS | code[some[again]], 1)
            is_word = word != _END
            hit, mine = at[found & is_word], owner[found & is_word]
            sums = [np.bincount(mine, weights=weights, minlength=rows).astype(np.float64) for weights in (None, base[hit], cost[hit])]
            ids = np.arange(row, row + rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.nulls(rows, pa.int64()), chunk.column("text_key"), chunk.column("doc_id"), chunk.column("held_out"),
                 pa.array(words.counts.astype(np.int64)), *(pa.array(s) for s in sums), pa.nulls(rows, pa.binary())], names)
            rest = word[~found & is_word]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner[~found & is_word]]), pa.array(rest.view(np.int64)), *[pa.nulls(len(rest), pa.int64())] * 2,
                 pa.nulls(len(rest), pa.bool_()), pa.nulls(len(rest), pa.int64()), *[pa.nulls(len(rest), pa.float64())] * 3,
                 pa.nulls(len(rest), pa.binary())], names)
            row += rows
    if row:
        for part in _slices([table.astype(np.float32)]):
            yield pa.RecordBatch.from_arrays(
                [part.column("part").cast(pa.int64()), *[pa.nulls(part.num_rows, pa.int64())] * 3, pa.nulls(part.num_rows, pa.bool_()),
                 pa.nulls(part.num_rows, pa.int64()), *[pa.nulls(part.num_rows, pa.float64())] * 3, part.column("counts")], names)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of partial tables with ``size`` entries that were cut into slices."""
    sums = parts.repartition(min(size // _SLICE, 64), "part").mapInArrow(_add_slices, "part int, counts binary")
    out = np.zeros((size // _SLICE, _SLICE), dtype=np.float32)
    for row in sums.collect():
        out[row.part] = np.frombuffer(row.counts, dtype=np.float32)
    return out.ravel()


def _least_count(costs: DataFrame, most: int) -> float:
    """The size class, by count, from which on there are at most ``most`` words."""
    size = F.floor(F.log2(F.col("n") + 1) * 16)
    words, least = 0, float("inf")
    for row in sorted(costs.groupBy(size.alias("size")).count().collect(), reverse=True):
        words += row["count"]
        if words > most:
            break
        least = row["size"]
    return least


def score_documents(documents: DataFrame,
                    held_out: str = "pmod(crc32(cast(coalesce(cast(doc_id as string), '') as binary)), 7) = 2",
                    frequent_words: int = FREQUENT_WORDS, mixer_words: int = MIXER_WORDS,
                    words_per_share: int = WORDS_PER_SHARE) -> DataFrame:
    """The log10 probability of every text under a model learned from the same table.

    Texts for which the SQL condition ``held_out`` is true are scored but not learned from.
    A-Z is folded to a-z; a text's tokens are its words and one end, so a null or empty text
    is only an end.  Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score`` (words
    drawn independently by their training counts plus one) and ``score`` (the mixed predictors).

    A word's contexts are up to three words before it.  A training text's own words are taken off
    those contexts first, so a high score means that other texts say the same.

    Counts cover all training texts.  The spelling mixers get first weights from ``mixer_words``
    words and then learn from all training words that have no code.  Word contexts are dealt over tasks of about
    ``words_per_share`` words, and a task's mixers learn from all training words that it gets.
    The uses of a context that has over a quarter of such a share are spread over tasks, which get
    its counts over all texts.  Every task holds the spelling tables, of fixed size, and at most
    ``frequent_words`` words; the costs of all others are joined.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                              F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
                      .withColumn("text_key", F.xxhash64("doc_id", "text")))
    found = (texts.mapInArrow(_vocabulary, "key long, word binary, n long, uses long")
                  .groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"), F.sum("uses").alias("uses")).checkpoint())
    words = found.filter("word is not null")
    busy = found.filter(F.col("word").isNull() & (F.col("uses") * 4 > words_per_share)).select("key").toArrow()
    busy = np.sort(busy.column("key").to_numpy().view(np.uint64))
    rows, ends = texts.agg(F.count(F.lit(1)), F.count_if(~F.col("held_out"))).first()
    seen, total, uses = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0))).first()
    distinct, total = seen + (ends > 0), total + ends

    model = Speller()
    # a partial table per task: enough words for each that the tables stay smaller than the words
    trained = words.filter("n > 0").select("word")
    sums = _summed(trained.coalesce(seen // WORDS_PER_TABLE + 1).mapInArrow(_count_bits, "part int, counts binary"),
                   sum(len(t) for t in model.counts))
    model.counts = np.split(sums, np.cumsum([len(t) for t in model.counts])[:-1])
    least = _least_count(words.filter("n > 1"), frequent_words)
    coded = (F.col("n") > 1) & (F.floor(F.log2(F.col("n") + 1) * 16) >= least)
    sample = words.filter("n > 0").orderBy("n", F.xxhash64("key")).limit(mixer_words).select("word").toArrow()
    if sample.num_rows:
        model.learn(*_spelled(sample))
        spelled = words.filter((F.col("n") > 0) & ~coded).select("word")
        sums = _summed(spelled.mapInArrow(partial(_sum_words, model=send(spark, model)), "part int, counts binary"), _SLICE)
        size = model.mixers[0].sums_size
        for place, mixer in enumerate(model.mixers):
            mixer.move(sums[place * size:][:size].astype(np.float64))
    top = words.filter(coded).select("key", "n").toArrow()
    costs = words.filter(~coded).mapInArrow(partial(_cost_words, model=send(spark, model)), "key long, n long, cost double").checkpoint()
    keys = np.r_[top.column("key").to_numpy().view(np.uint64), _END]
    order = np.argsort(keys)
    keys, n = keys[order], np.r_[top.column("n").to_numpy(), max(ends, 1)][order]
    base = lambda count: np.log10((count + 1) / (total + distinct + 1))
    within = np.log10(n / np.bincount(_codes(keys), weights=n)[_codes(keys)])
    frequent = send(spark, (keys, base(n), within, busy))
    sums = texts.mapInArrow(partial(_add_up, frequent=frequent), _SUMS).withColumn("task", F.spark_partition_id()).checkpoint()
    rare = (sums.filter("key is not null").select("task", "row", "key").join(costs, "key")
                .groupBy("task", "row").agg(F.sum(F.expr("if(n > 0, 1, 0)")).alias("more_known"),
                                            F.sum(F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))).alias("more_base"),
                                            F.sum("cost").alias("more_cost")))
    table = _summed(sums.filter("counts is not null").select(F.col("row").cast("int").alias("part"), "counts"),
                    ((1 << _CLASS_BITS) + -(-len(busy) // 8) * 8) << _CODE_BITS)
    classes, table = np.split(table, [1 << (_CLASS_BITS + _CODE_BITS)])
    counts = send(spark, (classes, busy, table.reshape(-1, 1 << _CODE_BITS)))
    shares = (uses + rows) // words_per_share + 1
    placed = (texts.mapInArrow(partial(_deal, shares=shares, frequent=frequent), "share int, block long, texts binary, contexts binary, thirds binary, codes binary")
                   .groupBy("share").applyInArrow(lambda rows: _score_share(rows, counts), "block long, texts binary, costs binary")
                   .groupBy("block").applyInArrow(_add_shares, "text_key long, cost double")
                   .groupBy("text_key").agg(F.avg("cost").alias("placed")))
    more = lambda column: F.coalesce(f"more_{column}", F.lit(0)) + F.col(column)
    return (sums.filter("key is null and counts is null").join(rare, ["task", "row"], "left").join(placed, "text_key")
                .select("doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
                        (more("known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                        (more("base") + float(base(ends))).alias("base_score"),
                        (more("cost") + F.col("placed") + float(within[keys == _END][0])).alias("score")))
