"""Toxicity scores from a learned lexicon, tolerant of misspellings.

Lexicon.  From labelled documents, words and word beginnings are taken that
occur in toxic ones and hardly ever elsewhere.  Near copies count once, by a
sketch of their text, so that a copied document cannot vote its own rare words
into the lexicon.

Matching.  The lexicon is a trie, and each term stands for a Levenshtein
automaton: all spellings within one edit (two for long terms).  Trie and
automata are intersected as an automaton whose states are sets of (trie node,
edits so far); states are made when a text first needs them.  A beginning may be
misspelled too and then go on in any way, but its last letter must be there,
or masked: without it, it would be a shorter beginning, which harmless words share.  Whole
words that a beginning covers stay in the trie, so their misspellings are found
wherever they are.  Spellings that clean training documents use are left out.
Where these keep bringing new ones near a beginning, its words have to be spelled
right.

Words are runs of letters.  Where digits or a sign stand between two of them, as
in a masked or disguised word, they are also tried as one spelling, in which each
digit or sign takes an edit.

Scores.  Each match counts fully, or less where quotation marks or words of
reporting in the window around it show that abuse is quoted.  A logistic model
turns the densest window, the number of distinct terms and the total into a
score from 0 to 1.

Null and empty texts score as texts without matches.  Labels that are null, and
labels of unknown documents, are ignored.  Without a toxic label every score is
that of a clean text.  Repeated rows get the same score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: A word, and the digits or the sign that join it to the next one.
JOINED = re.compile(r"([^\W\d_]+)((?:\d{1,2}|[^\w\s]|_)(?=[^\W\d_]))?")
#: Labelled documents that a model learns from, at most; chosen by the hash of their id.
MAX_TRAINING_DOCUMENTS = 20_000
#: Harmless terms that may be expected in a lexicon by chance.
MAX_FALSE_TERMS = 0.5
MIN_PREFIX, MAX_PREFIX = 3, 8
#: Share of clean documents that may bring a new word near a beginning, before its words have to be spelled right.
MAX_NEW_NEAR = 0.001
#: Words around a match that tell quotation from abuse, and words of the window whose matches are summed.
CONTEXT_WORDS, WINDOW_WORDS = 6, 50
QUOTED_WEIGHT = 0.3
QUOTES = re.compile("[\"“”„«»]")
#: Words whose match a worker remembers; the store is emptied when it is full.
REMEMBERED_WORDS = 200_000
REPORTING = frozenset("said says wrote called calls quoted quote quotes cited reads reported word words term slur".split())


def _sketch(words: list[str]) -> int:
    """Smallest hash of the five-word shingles; near copies mostly share it."""
    shingles = zip(*(words[k:] for k in range(5))) if len(words) > 5 else [words]
    return min(xxhash.xxh64_intdigest(" ".join(s)) for s in shingles) >> 1


def _spellings(text: str | None) -> tuple[list[str], list[tuple[int, int, str]]]:
    """Words, and joined spellings as (first word, number of words, spelling).

    Terms take two edits at most, so no more than two joints can be in one.
    """
    pairs = JOINED.findall((text or "").lower())
    joined = []
    for k, (word, joint) in enumerate(pairs):
        if joint:
            after, more = pairs[k + 1]
            joined.append((k, 2, word + joint + after))
            if more:
                joined.append((k, 3, word + joint + after + more + pairs[k + 2][0]))
    return [word for word, _ in pairs], joined


def _terms(words: set[str]) -> set[str]:
    """Whole words, and beginnings that go on, marked by a star."""
    return words | {w[:n] + "*" for w in words for n in range(MIN_PREFIX, min(len(w) - 1, MAX_PREFIX) + 1)}


def _tail(n: int, least: int, share: float) -> float:
    """Chance that at least ``least`` of n documents are toxic when each is with probability ``share``."""
    if least < n / 2 or not 0 < share < 1:
        return 1.0
    ways = [lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for k in range(least, n + 1)]
    return sum(exp(w + k * log(share) + (n - k) * log1p(-share)) for k, w in enumerate(ways, least))


def _needed(texts: dict[str, list[int]]) -> set[str]:
    """Terms that are frequent, or say something of texts that fewer than two better terms explain.

    The rest are mostly rare words of documents that were copied with changes.
    """
    explained: Counter[int] = Counter()
    keep = set()
    most = max(map(len, texts.values()), default=0)
    for term in sorted(texts, key=lambda t: (-len(texts[t]), t)):
        if len(texts[term]) >= 0.2 * most or sum(explained[t] < 2 for t in texts[term]) >= 3:
            keep.add(term)
            explained.update(texts[term])
    return keep


def training_documents(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Labelled texts to learn from: (text, toxic), at most ``most`` of them."""
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    return staged(rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-training")


def learn_terms(training: DataFrame) -> dict[str, float]:
    """Terms with their weight: the log of how much likelier a document with the term is toxic.

    Every term of three or more toxic documents is tested; only significance limits the lexicon.
    """

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = WORD.findall((text or "").lower())
                if words:
                    rows.append((_sketch(words), list(_terms(set(words)))))
            yield pd.DataFrame(rows, columns=["sketch", "terms"])

    def clean_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_terms(set(WORD.findall((text or "").lower()))))
        yield pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "clean": list(counts.values())})

    held = staged(training.where("toxic = 1").mapInPandas(seen, "sketch long, terms array<string>")
                  .select("sketch", F.explode("terms").alias("term")).distinct(), "toxic-terms")
    n_toxic, n_clean = (training.where(f"toxic = {k}").count() for k in (1, 0))
    share = n_toxic / max(n_toxic + n_clean, 1)

    @F.pandas_udf("double")
    def chance(toxic: pd.Series, clean: pd.Series) -> pd.Series:
        return pd.Series([_tail(t + c, t, share) for t, c in zip(toxic.tolist(), clean.tolist())], dtype="float64")

    common = staged(held.groupBy("term").agg(F.count(F.lit(1)).alias("toxic")).where("toxic >= 3"), "common-terms")
    clean = (training.where("toxic = 0").mapInPandas(clean_counts, "term string, clean long")
             .groupBy("term").agg(F.sum("clean").alias("clean")))
    # a beginning is a term of its own only where several words share it; else the longer one is
    longer = (common.groupBy(F.regexp_replace("term", r".\*?$", "*").alias("term")).agg(F.max("toxic").alias("longer")))
    both = (common.join(clean, "term", "left").fillna(0, ["clean"]).where("toxic >= 4 * clean")
            .where(chance("toxic", "clean") * common.count() < MAX_FALSE_TERMS)
            .join(longer, "term", "left").fillna(0, ["longer"]).toPandas())
    both["weight"] = np.log((both["toxic"] / max(n_toxic, 1)) / ((both["clean"] + 0.5) / (n_clean + 1)))
    terms: dict[str, float] = {}
    for term, weight, n, most in sorted(zip(both["term"], both["weight"], both["toxic"], both["longer"]),
                                        key=lambda x: (len(x[0]), x[0])):
        covered = any(term[:k] + "*" in terms for k in range(MIN_PREFIX, len(term.rstrip("*"))))
        if not covered and (not term.endswith("*") or n > 1.25 * most):
            terms[term] = float(weight)
    texts: dict[str, list[int]] = {t: [] for t in terms}
    for row in held.where(F.col("term").isin(list(terms))).toLocalIterator() if terms else ():
        texts[row["term"]].append(row["sketch"])
    needed = _needed(texts)
    kept = {t: weight for t, weight in terms.items() if t in needed}

    @F.pandas_udf("string")
    def beginning(words: pd.Series) -> pd.Series:
        return pd.Series([_beginning(w, kept) for w in words], dtype=object)

    # words that a beginning covers are kept for their misspellings
    covered = common.where(~F.col("term").endswith("*")).select("term", beginning("term").alias("start"))
    return kept | {row["term"]: kept[row["start"]] for row in covered.where("start is not null").toLocalIterator()}


def _beginning(word: str, terms: Container[str]) -> str | None:
    """The shortest beginning among the terms that this word goes on from."""
    starts = (word[:n] + "*" for n in range(MIN_PREFIX, min(len(word) - 1, MAX_PREFIX) + 1) if word[n].isalpha())
    return next((start for start in starts if start in terms), None)


@dataclass
class FuzzyLexicon:
    """The trie of the terms, intersected with their Levenshtein automata."""

    terms: dict[str, float]
    not_these: frozenset[str] = frozenset()
    known: dict[str, str | None] = field(default_factory=dict)

    def __post_init__(self):
        self.next: list[dict[str, int]] = []
        self.ends: list[tuple[str, int] | None] = []
        self.longest: list[int] = []
        #: By node and last letter, where a beginning is complete; and where any further letter leads from there.
        self.complete: dict[int, dict[str, int]] = {}
        self.onward: dict[int, int] = {}
        self._node()
        for term in self.terms:
            word, node = term.rstrip("*"), 0
            meant = _beginning(word, self.terms) or term
            if meant.endswith("*") and meant in self.not_these:
                continue
            for letter in word[:-1] if term.endswith("*") else word:
                self.longest[node] = max(self.longest[node], len(word))
                if letter not in self.next[node]:
                    self.next[node][letter] = self._node()
                node = self.next[node][letter]
            self.longest[node] = max(self.longest[node], len(word))
            if term.endswith("*"):
                whole = self._node(len(word))
                self.complete.setdefault(node, {})[word[-1]] = whole
                self.onward[whole] = rest = self._node(len(word))
                self.onward[rest] = node = rest
            self.ends[node] = (meant, self.edits(len(word)))
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _node(self, longest: int = 0) -> int:
        self.next.append({})
        self.ends.append(None)
        self.longest.append(longest)
        return len(self.next) - 1

    @staticmethod
    def edits(length: int) -> int:
        """Edits that a term of this length may take: none below five letters, two from nine."""
        return (length >= 5) + (length >= 9)

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        """Number of the state for these nodes and all that dropped letters of a term lead to."""
        best: dict[int, int] = {}
        todo = list(nodes)
        while todo:
            node, edits = todo.pop()
            if edits > self.edits(self.longest[node]) or best.get(node, 9) <= edits:
                continue
            best[node] = edits
            todo += [(below, edits + 1) for below in self.next[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        to = set()
        for node, edits in self.sets[state]:
            if node in self.onward:
                if letter.isalpha() or self.onward[node] == node:
                    to.add((self.onward[node], edits))
                continue
            to.add((node, edits + 1))
            to.update((whole, edits + (own != letter)) for own, whole in self.complete.get(node, {}).items()
                      if own == letter or not letter.isalpha())
            to.update((below, edits + (own != letter)) for own, below in self.next[node].items())
        self.moves[state][letter] = self._state(to)
        return self.moves[state][letter]

    def match(self, word: str) -> str | None:
        """The term that this word spells or nearly spells."""
        if word in self.known:
            return self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = found = self._find(word)
        return found

    def _find(self, word: str) -> str | None:
        if start := _beginning(word, self.terms):
            return start
        if word in self.terms:
            return word
        if word in self.not_these:
            return None
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if not self.sets[state]:
                return None
        near = [(edits, *self.ends[node]) for node, edits in self.sets[state] if self.ends[node]]
        return min(((edits, term) for edits, term, most in near if edits <= most), default=(0, None))[1]


def match_features(text: str | None, lexicon: FuzzyLexicon) -> tuple[float, float, float]:
    """Weight of the densest window, distinct terms, and total weight, each on a log scale."""
    words, joined = _spellings(text)
    hits = {w: term for w in set(words) if (term := lexicon.match(w))}
    found = {k: hits[w] for k, w in enumerate(words) if w in hits} if hits else {}
    for k, n, spelling in joined:
        if found.keys().isdisjoint(range(k, k + n)) and (term := lexicon.match(spelling)):
            found[k] = term
    if not found:
        return 0.0, 0.0, 0.0
    at = sorted(found.items())
    quoted = _quoted(text, words, [k for k, _ in at])
    weights = np.array([QUOTED_WEIGHT if q else 1.0 for q in quoted])
    place = np.array([k for k, _ in at])
    total = np.r_[0, weights.cumsum()]
    densest = (total[np.searchsorted(place, place + WINDOW_WORDS)] - total[:-1]).max()
    distinct: dict[str, float] = {}
    for (_, term), weight in zip(at, weights):
        distinct[term] = max(weight, distinct.get(term, 0.0))
    return float(np.log1p(densest)), float(np.log1p(sum(distinct.values()))), float(np.log1p(total[-1]))


def _quoted(text: str, words: list[str], places: list[int]) -> list[bool]:
    """Whether each match stands between quotation marks or next to a word of reporting."""
    inside = set()
    if len(QUOTES.findall(text)) > 1:
        n = 0
        for k, part in enumerate(QUOTES.split(text.lower())):
            more = len(WORD.findall(part))
            if k % 2:
                inside.update(range(n, n + more))
            n += more
    return [k in inside or not REPORTING.isdisjoint(words[max(0, k - CONTEXT_WORDS):k + CONTEXT_WORDS + 1])
            for k in places]


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Weights, the constant last, of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge * len(x) / 100] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
    return w


@dataclass
class ToxicityModel:
    """A lexicon, spellings that it must leave alone, and the weights of the score."""

    terms: dict[str, float]
    not_these: frozenset[str]
    weights: list[float]

    def scorer(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms, self.not_these)

    def score(self, text: str | None, lexicon: FuzzyLexicon) -> float:
        z = float(np.dot(self.weights, [*match_features(text, lexicon), 1.0]))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts that they belong to."""
    training = training_documents(docs, labels, most)
    terms = learn_terms(training)

    def near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, counts = FuzzyLexicon(terms), Counter()
        for batch in batches:
            for text in batch["text"]:
                words, joined = _spellings(text)
                counts.update((w, t) for w in {*words, *(spelling for _, _, spelling in joined)}
                              if (t := lexicon.match(w)) and t != w and t != _beginning(w, terms))
        yield pd.DataFrame([(*near, n) for near, n in counts.items()], columns=["word", "term", "n"])

    clean = training.where("toxic = 0")
    usual = (clean.mapInPandas(near_words, "word string, term string, n long")
             .groupBy("word", "term").agg(F.sum("n").alias("n")).toPandas())
    # words seen once tell how often a further document brings one not seen before
    new = usual.loc[(usual["n"] == 1) & usual["term"].str.endswith("*"), "term"].value_counts()
    left_out = frozenset(usual["word"]) | frozenset(new.index[new > MAX_NEW_NEAR * clean.count()])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = FuzzyLexicon(terms, left_out)
        for batch in batches:
            rows = [match_features(text, lexicon) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    seen = training.mapInPandas(features, "a double, b double, c double, toxic int").toPandas()
    if seen["toxic"].nunique() < 2:
        weights = np.array([1.0, 1.0, 1.0, -3.0])
    else:
        weights = _logistic(seen[["a", "b", "c"]].to_numpy(), seen["toxic"].to_numpy().astype(float))
    return ToxicityModel(terms, left_out, weights.tolist())


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """Column function from a text to its score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        lexicon = own.scorer()
        for texts in batches:
            yield pd.Series([own.score(t, lexicon) for t in texts], dtype="float64")

    return score


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: those whose id's CRC-32 is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, model)(F.col(text_col).cast("string")) < limit)


def model_of(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model learned from the folder's labels, without the held-out documents."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and which were held out from training."""
    score = toxicity_score(spark, model_of(spark, folder))
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
