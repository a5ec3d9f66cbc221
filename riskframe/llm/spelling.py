"""Groups of spelling variants, found with k-d trees over letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such a step changes the letter counts by at most two in sum, so a
word's near words lie in a small box around its counts.  Words are dealt by
length and by the cells of a k-d tree; each word then searches the cells of its
own length within two steps, and those of the next length within one.  In a cell
a finer tree drops whole boxes that are too far away, and what is left is
compared letter by letter.

A word's form is its near word with the most occurrences (ties: the first in
code-point order) if that has ``ratio`` times as many as the word itself.  Its
root is found by following forms to the last one.

Counts are held in unary, a few bits for each letter: the distance of two codes
is then the number of differing bits, and a box is the bits that all its words
have and those that any has.  Counts above the limit are cut to it, which can
only bring words closer and so loses none.

Null and empty texts have no words, repeated documents count each time, and
documents without a frequent long word add nothing; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import staged

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
#: Counts that are kept for 32 groups of letters: a to z, and six for those with accents.
HIGHEST_COUNT = 4
LETTER_GROUPS = 32
#: Words in one cell of the tree that deals them to tasks, and words in a leaf of the tree within it.
CELL_WORDS = 40_000
LEAF_WORDS = 16
#: Words on which the dealing tree is fitted; it has no more than one cell for each ten of them.
TREE_SAMPLE = 100_000
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
FANOUT = 4

_GROUP = np.full(256, 255, np.uint8)
_GROUP[97:123] = np.arange(26)
_GROUP[192:] = 26 + np.arange(64) % 6


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_letters`` Latin letters with their occurrences n, A to Z in lower case."""
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())}, dtype=object)

        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # every letter that can be part of a word has one byte here; bytes lower only A to Z
                seen.update(word.findall((text or "").encode("latin-1", "replace").lower()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    partial = docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_codes(matrix: np.ndarray) -> np.ndarray:
    """Unary letter counts of each word as two unsigned 64-bit integers."""
    groups = _GROUP[matrix]
    bits = np.zeros((len(matrix), LETTER_GROUPS * HIGHEST_COUNT), np.uint8)
    for group in range(LETTER_GROUPS):
        count = (groups == group).sum(axis=1)
        for level in range(HIGHEST_COUNT):
            bits[:, group * HIGHEST_COUNT + level] = count > level
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def box_distance(codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least number of steps from each code to its box."""
    return np.bitwise_count((low & ~codes) | (codes & ~high)).sum(axis=-1, dtype=np.uint8)


def tree_leaves(codes: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows of the leaves of a k-d tree, neighbours side by side.

    Each node is cut at the count of one letter that comes closest to halving it;
    words with equal counts stay together.
    """
    bits = np.unpackbits(codes.view(np.uint8).reshape(len(codes), -1), axis=1, bitorder="little")
    leaves, open_nodes = [], [np.arange(len(codes))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) > most:
            share = bits[rows].sum(axis=0, dtype=np.int64)
            cut = int(np.argmin(np.abs(2 * share - len(rows))))
            if 0 < share[cut] < len(rows):
                above = bits[rows, cut] == 1
                open_nodes += [rows[above], rows[~above]]
                continue
        leaves.append(rows)
    return leaves


class LetterTree:
    """K-d tree over letter counts for searches by their distance."""

    def __init__(self, codes: np.ndarray):
        leaves = tree_leaves(codes, LEAF_WORDS)
        self.order = np.concatenate(leaves)
        self.codes = codes[self.order]
        self.ends = np.cumsum([len(rows) for rows in leaves])
        starts = np.r_[0, self.ends[:-1]]
        low, high = (f.reduceat(self.codes, starts) for f in (np.bitwise_and, np.bitwise_or))
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            self.levels.append((low, high))

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) of positions whose codes are at most ``most`` steps apart."""
        low, high = self.levels[-1]
        query, node = np.repeat(np.arange(len(queries)), len(low)), np.tile(np.arange(len(low)), len(queries))
        for depth in range(len(self.levels) - 1, -1, -1):
            low, high = self.levels[depth]
            near = box_distance(queries[query], low[node], high[node]) <= most
            query, node = query[near], node[near]
            if depth:
                query, node = np.repeat(query, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
                real = node < len(self.levels[depth - 1][0])
                query, node = query[real], node[real]
        sizes = np.diff(self.ends, prepend=0)[node]
        query = np.repeat(query, sizes)
        word = np.arange(len(query)) + np.repeat(self.ends[node] - np.cumsum(sizes), sizes)
        near = np.bitwise_count(queries[query] ^ self.codes[word]).sum(axis=1, dtype=np.uint8) <= most
        return query[near], self.order[word[near]]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one letter replaced (equal lengths) or inserted turns each short word into the long one."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    # the words must agree before the inserted letter and, shifted by one, after it
    ahead = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= size


def near_pairs(short: np.ndarray, long: np.ndarray, at_once: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Positions (short, long) of all near words of two letter matrices of equal or neighbouring lengths."""
    tree, codes = LetterTree(letter_codes(long)), letter_codes(short)
    most = 2 if short.shape[1] == long.shape[1] else 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(short), at_once):
        a, b = tree.search(codes[start:start + at_once], most)
        real = one_edit(short[a + start], long[b])
        found.append((a[real] + start, b[real]))
    return tuple(np.concatenate(side) for side in zip(*found))


def dealing_cells(words: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each long list of words of one length, the boxes of the cells that it is dealt to.

    The boxes cover all possible counts without overlap, so the sample on which
    they are fitted decides only how even the cells are.
    """
    total = words.count()
    sample = words.select("word").sample(min(1.0, TREE_SAMPLE / max(total, 1)), seed=1).limit(2 * TREE_SAMPLE).toPandas()
    most = max(10, int(CELL_WORDS * len(sample) / max(total, 1)))
    cells = {}
    for size, group in sample.groupby(sample["word"].str.len())["word"]:
        codes = letter_codes(letters(group.tolist()))
        bits = np.unpackbits(codes.view(np.uint8), axis=1, bitorder="little")
        boxes, every = [], LETTER_GROUPS * HIGHEST_COUNT
        open_nodes = [(np.arange(len(codes)), np.zeros(every, np.uint8), np.ones(every, np.uint8))]
        while open_nodes:
            rows, low, high = open_nodes.pop()
            share = bits[rows].sum(axis=0, dtype=np.int64)
            cut = int(np.argmin(np.abs(2 * share - len(rows))))
            if len(rows) <= most or not 0 < share[cut] < len(rows):
                boxes.append((low, high))
                continue
            first, above = cut - cut % HIGHEST_COUNT, bits[rows, cut] == 1
            more, fewer = low.copy(), high.copy()
            more[first:cut + 1] = 1
            fewer[cut:first + HIGHEST_COUNT] = 0
            open_nodes += [(rows[above], more, high), (rows[~above], low, fewer)]
        cells[int(size)] = tuple(np.packbits(np.array(side), axis=1, bitorder="little").view(np.uint64)
                                 for side in zip(*boxes))
    return cells


def near_words(words: DataFrame) -> DataFrame:
    """Parts of each word's near words: word, n_near, and the best one as form_n and form."""
    cells = dealing_cells(words)
    whole = (np.zeros((1, 2), np.uint64), ~np.zeros((1, 2), np.uint64))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = batch["word"].astype(object)
            for size, rows in batch.groupby(batch["word"].str.len()):
                codes = letter_codes(letters(rows["word"].tolist()))
                for length, most in ((int(size), 2), (int(size) + 1, 1)):
                    low, high = cells.get(length, whole)
                    for cell in range(len(low)):
                        apart = box_distance(codes, low[cell], high[cell])
                        yield (rows[apart <= most].assign(length=length, cell=cell, home=(apart == 0)[apart <= most]
                                                          & (length == size)))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.astype({"word": object}).sort_values("word", ignore_index=True)
        length = int(cell["length"].iloc[0])
        own = cell["word"].str.len().to_numpy() == length
        home = np.flatnonzero(cell["home"])
        ends = []
        for asking in (np.flatnonzero(own), np.flatnonzero(~own)):
            if len(home) and len(asking):
                a, b = near_pairs(letters(cell["word"][asking].tolist()), letters(cell["word"][home].tolist()))
                ends.append((asking[a], home[b]))
                if not own[asking[0]]:
                    # only shorter words ask longer ones, so both learn of the pair here
                    ends.append((home[b], asking[a]))
        if not ends:
            return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []}, dtype=object)
        word, near = (np.concatenate(side) for side in zip(*ends))
        n = cell["n"].to_numpy()
        order = np.lexsort((near, -n[near], word))
        word, first, count = np.unique(word[order], return_index=True, return_counts=True)
        best = near[order][first]
        names = cell["word"]
        return pd.DataFrame({"word": names[word].array, "n_near": count, "form_n": n[best], "form": names[best].array},
                            dtype=object)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell int, home boolean")
    return dealt.groupBy("length", "cell").applyInPandas(search, "word string, n_near long, form_n long, form string")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow the links (word, form) to the last form of each word; every round doubles the steps taken."""
    links = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word of the table (word, n): word, form, root, n, n_near, form_n."""
    words = staged(words.select("word", "n"), "words")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                        F.lit(None).cast("string").alias("form"))
    parts = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", "form_n", "form")
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))
    found = none.union(parts).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                                  F.min(best).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    named = staged(found.select("word", F.when(frequent, F.col("best.form")).alias("form"), "n", "n_near",
                                F.when(frequent, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
