"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest

from riskframe.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if near and counts[best] >= ratio * n else None, n, len(near))
    out = {}
    for word, (form, n, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (form, root, n, near, counts[form] if form else None)
    return out


def _variants(words, seed):
    """Made-up misspellings: each word changed by up to three chance edits."""
    rng = random.Random(seed)
    letters = "abcdeèéstn÷"
    out = set(words)
    for word in words:
        for _ in range(12):
            changed = list(word)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters), rng.choice(letters)])
            out.add("".join(changed))
    return sorted(w for w in out if w)


@pytest.mark.parametrize("cell_words", [40_000, 30])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(5)
    words = _variants(["transaction", "statement", "élèvement", "aaaaaaaaaaaa", "abcabcabcabc", "bcabcabcabca"], 7)
    counts = {w: rng.choice([2, 2, 3, 20, 30, 200, 2000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert got == _expected(counts)
    assert any(form and root != form for form, root, *_ in got.values())


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Payment PAYMENT payment1payment", "ÉLÉMENT élément ELéMENT", "short word", "x" * 30_000,
             "x" * 30_000, "наличные наличные", "once-only"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"payment": 4, "x" * 30_000: 2}
    assert {r.word for r in spelling.word_counts(docs, min_count=1).collect()} - set(got) == {"ÉlÉment", "élément", "elément"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0


def test_tree_finds_all_within_the_distance():
    rng = np.random.default_rng(2)
    words = rng.choice(np.frombuffer(b"abcdefgst", np.uint8), size=(600, 9))
    codes = spelling.letter_codes(words)
    apart = np.bitwise_count(codes[:, None] ^ codes[None]).sum(axis=2)
    got = set(zip(*(side.tolist() for side in spelling.LetterTree(codes).search(codes, 2))))
    assert got == set(zip(*(side.tolist() for side in np.nonzero(apart <= 2))))
