"""Backoff scores against a plain model over Python dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import language_model as lm

END = "\n"


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0D]+", lowered) + [END]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), defaultdict(Counter)
        for text in texts:
            before = None
            for word in _tokens(text):
                self.words[word] += 1
                self.pairs[before][word] += 1
                before = word
        self.n = sum(self.words.values())
        self.lost_word = self.losses(list(self.words.values()))
        self.lost_pair = self.losses([n for after in self.pairs.values() for n in after.values()])

    @staticmethod
    def losses(counts):
        times = Counter(counts)
        return lm.losses([times[r] for r in range(1, 7)])

    def alone(self, word):
        kept = lambda n: n - self.lost_word[min(n, 6)]
        if word in self.words:
            return kept(self.words[word]) / self.n
        return 1 - sum(kept(n) for n in self.words.values()) / self.n if self.n else 1.0

    def after(self, before, word):
        seen = self.pairs.get(before)
        if not seen:
            return self.alone(word)
        total, kept = sum(seen.values()), lambda n: n - self.lost_pair[min(n, 6)]
        if word in seen:
            return kept(seen[word]) / total
        left = 1 - sum(kept(n) for n in seen.values()) / total
        return left / (1 - sum(self.alone(w) for w in seen)) * self.alone(word)

    def score(self, text):
        words = _tokens(text)
        return sum(math.log10(self.after(a, b)) for a, b in zip([None, *words], words))


def _texts(count):
    """Made-up sentences over a small vocabulary, with odd texts among them."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)] + ["Élan", "THE", "the", "a\x1cb", " "]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40))) for _ in range(count)]
    return texts + [None, "", " \t\n", "  two\v\fspaces  ", texts[0], texts[0], "again " * 5000]


def _scores(spark, texts):
    rows = [(i, t, "clash", 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string, score double").repartition(3)
    return {r.id: r for r in lm.text_scores(docs, F.col("doc_id") % 4 != 1).collect()}


@pytest.mark.parametrize("tokens", [4_000_000, 150])
def test_scores_equal_the_plain_model(spark, monkeypatch, tokens):
    monkeypatch.setattr(lm, "BLOCK_TOKENS", tokens)
    monkeypatch.setattr(lm, "SLICE_TOKENS", 2 * tokens)
    texts = _texts(200)
    got = _scores(spark, texts)
    plain = PlainModel([t for i, t in enumerate(texts) if i % 4 != 1])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, row = _tokens(text), got[i]
        assert row.learned == (i % 4 != 1) and row.n_tokens == len(words) and row.train_tokens == plain.n
        assert row.n_known == sum(w in plain.words for w in words)
        base = sum(math.log10((plain.words[w] + 0.5) / (plain.n + 0.5 * (len(plain.words) + 1))) for w in words)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(plain.score(text), rel=1e-9)


def test_probabilities_add_up_to_one():
    plain = PlainModel(_texts(100))
    for before in [None, "w0", "w7", "never seen", "again"]:
        assert sum(plain.after(before, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    rows = lm.text_scores(docs, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3] and all(r.score == r.base_score == 0 for r in rows)
    assert lm.text_scores(docs.limit(0), F.lit(True)).count() == 0


def test_model_beats_single_words_on_unseen_documents(spark, data_dir):
    rows = lm.document_scores(spark, f"{data_dir}/sf0.001").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_a_slice_of_pairs_is_merged_in_little_memory():
    # some fifteen arrays of 64-bit numbers, with a pair for each token at most
    assert lm.SLICE_TOKENS * 15 * 8 <= 256 << 20
