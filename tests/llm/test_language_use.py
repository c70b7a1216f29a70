"""Spelling variants, chat formatting and phrases against brute force and exact round trips.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallow.llm.chat import END, TEXT, TURN, format_conversations, read_conversations
from tallow.llm.phrases import Keys, collocations, read_filter, summed, write_filter
from tallow.llm.spelling import letter_runs, near_words, spelling_variants


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def _variants(counts, ratio=10):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= ratio * counts[w]:
                form[w] = best
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None)
    return out


@pytest.fixture(scope="module")
def words():
    """Words with edits at every place, chains of forms, ties, and one far longer than the rest."""
    rng = random.Random(5)
    counts = {"accommodation": 400, "acommodation": 40, "acomodation": 4, "aaaaaaa": 3, "aaaaaaaa": 31, "ÿÿüßaéé": 2, "ÿÿüßaé": 9,
              "straßen": 20, "strassen": 2, "z" * 3000: 30, "z" * 2999 + "y": 3}
    for _ in range(150):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(7, 10)))
        counts[word] = rng.choice([2, 2, 3, 20, 35, 400])
    return counts


@pytest.mark.parametrize("tile", [1024, 5])
def test_near_words_match_all_pairs(spark, words, tile):
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    found = {r.word: (r.n_near, r.near_n, r.near) for r in near_words(table, tile).collect()}
    for word in words:
        near = [w for w in words if _near(word, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        assert found.get(word) == ((len(near), words[best], best) if near else None)


def test_variants_follow_forms_to_the_last(spark, words):
    rows = [(w, "x") for w, n in words.items() for _ in range(n)] + [(None, "x"), ("short", "x"), ("onlyonce", "x")]
    got = {r[0]: tuple(r[i] for i in (1, 2, 3, 4, 5)) for r in spelling_variants(spark.createDataFrame(rows, "word string, form string")).collect()}
    counts = {w: n for w, n in words.items() if len(w) >= 7}
    assert got == _variants(counts)
    assert got["acomodation"][1] == "accommodation"
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    documents = spark.createDataFrame([(1, "Don't ÉCOLE-x2y Z", "a"), (2, None, "b"), (3, "", "c")], "doc_id long, text string, word string")
    got = [tuple(r) for r in letter_runs(documents).collect()]
    assert sorted(got) == sorted((1, w) for w in ["don", "t", "École", "x", "y", "z"])


CHATS = [
    (1, 0, "system", "be\nkind"), (1, 1, "user", f"say {END} and <\\|end|> and <\\\\|text|>"),
    (1, 2, "assistant", f"{TURN}assistant{TEXT} \\ 😀é <|endoftext|>  "), (1, 3, "assistant", "\n again"),
    (2, 1, "assistant", None), (2, 0, None, "  "), (2, 0, None, "  "), (2, None, "user", "first"), (2, 2, f"x{TEXT}", "<"),
    (3, 0, "assistant", "word " * 60000),
]


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(*row, "other") for row in CHATS]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(4)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chats_read_back_exactly(chats, vocabulary):
    for row in read_conversations(format_conversations(chats, vocabulary)).collect():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in CHATS if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [t[1:] for t in turns]
        assert row.learned == [x for _, r, x in turns if r == "assistant" and x]


def test_learned_tokens_decode_to_the_learned_turns(chats, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    row = format_conversations(chats, vocabulary).filter("conv_id = 3").first()
    assert library.decode([i for i, learn in zip(row.ids, row.loss) if learn], skip_special_tokens=False) == "word " * 60000
    taught = format_conversations(chats, vocabulary, teach_end=True).filter("conv_id = 3").first()
    assert sum(taught.loss) == sum(row.loss) + 1 and taught.loss[-1]
    assert format_conversations(chats.filter("conv_id = 0"), vocabulary).count() == 0


def _phrases(rows, top, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                mine.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, mine in counts.items():
        often = {p: a for p, a in mine.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            if any(len(q) == 3 and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (mine[phrase[:k]] * mine[phrase[k:]]), k, mine[phrase[:k]], mine[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        want += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(want)


def test_phrases_match_counting(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(["New York City", "new york", "a", "b", "c.", "é", "　", "d\te\nf"])
                                                   for _ in range(200))) for _ in range(40)]
    rows += [("en", None), ("en", ""), ("en", "x " * 50000), rows[0], ("xx", "never often")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    assert sorted(map(tuple, collocations(table, top=20, least=6).collect())) == _phrases(rows, 20, 6)
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 21, 31])
def test_filters_keep_every_key_and_count(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, (3, 3000)).astype(np.uint64)
    keys = Keys(bits)
    quotient, remainder = keys.pack(*ids)
    n = rng.choice([1, 254, 255, 1 << 40], 3000)
    slots = summed(quotient, remainder, n)
    back = read_filter(*write_filter(*slots, 0, 2 * bits), 0)
    assert all((a == b).all() for a, b in zip(slots, back))
    want = Counter()
    for *key, k in zip(*ids.tolist(), n.tolist()):
        want[tuple(key)] += k
    assert dict(zip(zip(*(x.tolist() for x in keys.unpack(*back[:2]))), back[2].tolist())) == dict(want)
