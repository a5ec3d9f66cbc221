"""Katz backoff language model over word pairs, learned from some documents and applied to all.

The probability of a word after another is its discounted share of what
followed there in training.  If it never did, the history's backoff weight times
the word's own probability takes its place; a word that training never saw gets
what the discounts of single words left over.  Discounts follow Good and Turing
for counts up to five and take a hundredth off higher ones, so every history
leaves room for new words.  The weights make the probabilities after each
history add up to one.

Nothing that grows with the corpus is held in one place.  Texts are encoded in
blocks of a few million tokens.  Each block sends every different pair once,
with its count, to the slice of the table that its second word belongs to; the
slices add up and answer.  A word with more than a thousandth of all tokens is
spread over all slices.  Words are told apart by 64-bit hashes.

Null and empty texts consist of the end mark alone.  Repeated rows and rows
without an id are scored like any other, an empty table gives an empty result,
and without any training text every word is the unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from riskframe.session import staged
from riskframe.sources.tables import read_table

#: White space is never part of a word, so it can mark the end of a text.
END = "\n"
#: What stands before the first word.
START = 0
BLOCK_TOKENS = 1_500_000
#: Tokens for each slice of the pair table; a slice is merged by one task, which holds some 15 numbers for each pair.
SLICE_TOKENS = 2_000_000
#: A word with a larger share of the tokens is spread over all slices; there are fewer than 1000.
SPREAD_SHARE = 0.001
TURING_COUNTS = 5
#: What higher counts lose.
HIGH_LOSS = 0.01


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True) if values.size else b""


def _unpack(data: bytes, dtype: str, size: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), dtype) if size else np.zeros(0, dtype)


def losses(counts_of_counts: list[int]) -> np.ndarray:
    """How much of a count r is set aside, for r from 0 to 5 and for all above (last entry).

    ``counts_of_counts`` holds how many entries were seen once, twice, and so on
    up to six times.  Where these are too few for a Good-Turing discount between
    zero and one, half a count is set aside.
    """
    n = [0, *counts_of_counts]
    k = TURING_COUNTS
    cut = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    lost = [0.0]
    for r in range(1, k + 1):
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut != 1 else 0.0
        lost.append(r * (1 - kept) if 0 < kept < 1 else 0.5)
    return np.array(lost + [HIGH_LOSS])


def discounted(counts: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Counts less what is set aside."""
    return counts - lost[np.minimum(counts, TURING_COUNTS + 1)]


@dataclass(frozen=True)
class Words:
    """What is known of single words: N tokens, V words, starts, discounts, and the most frequent words."""
    tokens: int
    distinct: int
    texts: int
    lost: np.ndarray
    unseen: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    slices: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; all unknown words share one."""
        return np.where(counts > 0, discounted(counts, self.lost) / max(self.tokens, 1), self.unseen)


def encoded_blocks(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts as word numbers: one row for each few million tokens, with its documents and its own dictionary."""
    schema = StructType([StructField("ids", ArrayType(docs.schema[id_col].dataType)), *StructType.fromDDL(
        "block long, learned array<boolean>, sizes array<int>, tokens long, words int, hashes binary, counts binary, "
        "codes binary")])

    def row(part: list[tuple], block: int) -> pa.RecordBatch:
        ids, learned, sizes = (pa.concat_arrays([p[k] for p in part]) for k in range(3))
        flat = pa.chunked_array([p[3] for p in part] + [pa.array([END])]).combine_chunks().dictionary_encode()
        sizes = sizes.to_numpy()
        words, end = flat.indices.to_numpy(), flat.indices[-1].as_py()
        codes = np.full(len(words) - 1 + len(sizes), end, np.int32)
        last = np.zeros(len(codes), bool)
        last[np.cumsum(sizes + 1) - 1] = True
        codes[~last] = words[:-1]
        of_learned = np.repeat(learned.to_numpy(zero_copy_only=False), sizes + 1)
        counts = np.bincount(codes[of_learned], minlength=len(flat.dictionary))
        hashes = pd.util.hash_array(flat.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
        values = [ids.to_pylist(), block, learned.to_pylist(), (sizes + 1).tolist(), len(codes), len(hashes),
                  _pack(hashes), _pack(counts), _pack(codes)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (
            pa.list_(ids.type), pa.int64(), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.int32(),
            pa.binary(), pa.binary(), pa.binary()))], names=schema.names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64))
            # a token takes about six bytes
            cuts = np.flatnonzero(np.diff(upto // (6 * BLOCK_TOKENS))) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(upto)]):
                if start == end:
                    continue
                texts = batch.slice(start, end - start)
                split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.column(2), "")))
                words = split.flatten()
                real = pc.not_equal(words, "")
                ends = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
                offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
                part.append((texts.column(0), texts.column(1), pa.array(np.diff(ends[offsets])), words.filter(real)))
                held += len(part[-1][3])
                if held >= BLOCK_TOKENS / 2:
                    yield row(part, block)
                    part, held, block = [], 0, block + 1
        if part:
            yield row(part, block)

    texts = docs.select(F.col(id_col), F.coalesce(learn, F.lit(False)), F.col(text_col).cast("string"))
    return texts.toDF("id", "learned", "text").mapInArrow(encode, schema)


def count_words(blocks: DataFrame) -> Words:
    """Totals over all training tokens."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = _unpack(row.counts, "int64", row.words)
                yield pd.DataFrame({"word": _unpack(row.hashes, "int64", row.words)[counts > 0], "n": counts[counts > 0]})

    words = staged(blocks.select("words", "hashes", "counts").mapInPandas(entries, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    once = [F.count_if(F.col("n") == r) for r in range(1, TURING_COUNTS + 2)]
    total, distinct, *counts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), *once).first()
    texts = blocks.agg(F.sum(F.size(F.filter("learned", lambda x: x))), F.sum("tokens")).first()
    lost = losses(counts)
    high = distinct - sum(counts[:TURING_COUNTS])
    unseen = (np.dot(lost[1:TURING_COUNTS + 1], counts[:TURING_COUNTS]) + high * HIGH_LOSS) / total if total else 1.0
    frequent = words.where(F.col("n") > SPREAD_SHARE * total).orderBy("word").collect()
    return Words(int(total), int(distinct), int(texts[0] or 0), lost, float(unseen),
                 np.array([r["word"] for r in frequent], np.int64), np.array([r["n"] for r in frequent], np.int64),
                 max(1, -(-int(texts[1] or 0) // SLICE_TOKENS)))


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of word hashes."""
    h = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ word.view(np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class BlockPairs:
    """The different pairs of a block, sorted by slice, and where its texts start."""

    def __init__(self, row, known: Words):
        codes, self.width = _unpack(row.codes, "int32", row.tokens), row.words + 1
        self.sizes = np.asarray(row.sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.r_[np.int32(0), codes[:-1] + np.int32(1)]
        before[self.starts] = 0
        self.tokens = codes.astype(np.int64) * self.width + before
        self.hashes = _unpack(row.hashes, "int64", row.words)
        self.known = known

    def sort(self, keys: np.ndarray) -> np.ndarray:
        """Take the different pairs in rising order; returns the order by slice that they are kept in."""
        code, before = keys // self.width, keys % self.width
        word, first = self.hashes[code], np.r_[START, self.hashes][before]
        slices = np.uint64(self.known.slices)
        part = (self.hashes.view(np.uint64) % slices).astype(np.int32)[code]
        spread = np.isin(self.hashes, self.known.frequent)[code]
        part[spread] = _mixed(first[spread], word[spread]) % slices
        order = np.argsort(part.astype(np.int16) if self.known.slices < 1 << 15 else part, kind="stable")
        self.first, self.word, self.part = first[order], word[order], part[order]
        return order

    def counted(self, learned: np.ndarray) -> np.ndarray:
        """How often each pair occurs in the texts that are learned from."""
        tokens = np.sort(self.tokens * 2 + np.repeat(learned, self.sizes))
        begin = np.flatnonzero(np.r_[True, tokens[1:] >> 1 != tokens[:-1] >> 1])
        return np.add.reduceat(tokens & 1, begin)[self.sort(tokens[begin] >> 1)]

    def places(self) -> np.ndarray:
        """The place of each token's pair among the sorted ones."""
        by_key = np.argsort(self.tokens)
        new = np.r_[True, self.tokens[by_key][1:] != self.tokens[by_key][:-1]]
        order = self.sort(self.tokens[by_key[new]])
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        places = np.empty_like(by_key)
        places[by_key] = moved[np.cumsum(new) - 1]
        return places


def _totals(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the values by group: the rows in group order, where each group starts there, and its sum."""
    order = np.argsort(groups)
    begin = np.flatnonzero(np.r_[True, groups[order][1:] != groups[order][:-1]])
    return order, begin, np.add.reduceat(values[order], begin)


def _handed_back(order: np.ndarray, begin: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each group's value at all of its rows."""
    out = np.empty(len(order), values.dtype)
    out[order] = np.repeat(values, np.diff(np.r_[begin, len(order)]))
    return out


def count_pairs(blocks: DataFrame, known: Words) -> DataFrame:
    """Merge the blocks' pairs by slice.

    Rows with a block answer it with the counts of its pairs and of their second
    words.  Rows without one hold, for each first word, what followed it in the
    slice: the sum and the number of counts 1, 2, ... 5 and above, and the
    followers' own probabilities.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs = BlockPairs(row, known)
                counts = pairs.counted(np.asarray(row.learned, bool))
                slices, begin = np.unique(pairs.part, return_index=True)
                for part, a, b in zip(slices, begin, np.r_[begin[1:], len(counts)]):
                    yield pd.DataFrame({"slice": [part], "block": [row.block], "pairs": [b - a]} | {
                        name: [_pack(values[a:b])] for name, values in
                        (("first", pairs.first), ("word", pairs.word), ("counts", counts))})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        first, word, counts = (np.concatenate([_unpack(data, "int64", size) for data, size in zip(rows[name], rows["pairs"])])
                               for name in ("first", "word", "counts"))
        order, begin, total = _totals(_mixed(first, word).view(np.int64), counts)
        every = _handed_back(order, begin, total)
        first, second = first[order[begin]], word[order[begin]]
        by_word, name, own = _totals(second, total)
        names = second[by_word[name]]
        if len(known.frequent):
            at = np.minimum(np.searchsorted(known.frequent, names), len(known.frequent) - 1)
            own = np.where(known.frequent[at] == names, known.frequent_counts[at], own)
        own = _handed_back(by_word, name, own)
        of_word = _handed_back(order, begin, own)
        ends = np.cumsum(rows["pairs"].to_numpy())[:-1]
        out = [{"block": block, "counts": _pack(c), "words": _pack(w)}
               for block, c, w in zip(rows["block"], np.split(every, ends), np.split(of_word, ends))]
        seen = np.flatnonzero(total)
        seen = seen[np.argsort(first[seen])]
        begin = np.flatnonzero(np.r_[True, first[seen][1:] != first[seen][:-1]])[:len(seen)]
        kinds = np.minimum(total[seen], TURING_COUNTS + 1)
        sums = {"total": total[seen], "own": known.probability(own[seen])}
        sums = {name: np.add.reduceat(values, begin) if len(seen) else values for name, values in sums.items()}
        at = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(seen)]))
        times = np.bincount(at * (TURING_COUNTS + 1) + kinds - 1, minlength=len(begin) * (TURING_COUNTS + 1))
        out.append({"block": None, "histories": len(begin), "first": _pack(first[seen[begin]]), "times": _pack(times),
                    "seen": [int((total == r).sum()) for r in range(1, TURING_COUNTS + 2)]}
                   | {name: _pack(values) for name, values in sums.items()})
        part = rows["slice"].iloc[0]
        columns = ("block", "counts", "words", "histories", "first", "total", "times", "own", "seen")
        return pd.DataFrame([[part] + [r.get(c) for c in columns] for r in out], columns=["slice", *columns], dtype=object)

    asked = blocks.mapInPandas(ask, "slice int, block long, pairs long, first binary, word binary, counts binary")
    return asked.groupBy("slice").applyInPandas(merge, "slice int, block long, counts binary, words binary, "
                                                "histories long, first binary, total binary, times binary, own binary, "
                                                "seen array<long>")


def backoff_weights(merged: DataFrame, lost: np.ndarray) -> DataFrame:
    """The weight of each history (word hash): what its followers leave over, shared among all other words."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                size = int(row.histories)
                times = _unpack(row.times, "int64", size * (TURING_COUNTS + 1)).reshape(size, TURING_COUNTS + 1)
                yield pd.DataFrame({"first": _unpack(row.first, "int64", size), "total": _unpack(row.total, "int64", size),
                                    "left": times @ lost[1:], "own": _unpack(row.own, "float64", size)})

    parts = merged.where("block is null").select("histories", "first", "total", "times", "own").mapInPandas(
        entries, "first long, total long, left double, own double")
    sums = parts.groupBy("first").agg(*[F.sum(c).alias(c) for c in ("total", "left", "own")])
    return sums.select("first", (F.col("left") / F.col("total") / (1 - F.col("own"))).alias("weight"))


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, learned, n_tokens, n_known, train_tokens, base_score and score.

    ``learn`` says which documents are learned from.  ``score`` is the text's
    log10 probability; ``base_score`` is that of single words with half a count added.
    """
    blocks = staged(encoded_blocks(docs, learn, id_col, text_col), "encoded-texts")
    known = count_words(blocks)
    merged = staged(count_pairs(blocks, known), "pair-counts")
    seen = merged.where("block is null").agg(*[F.sum(F.col("seen")[r]) for r in range(TURING_COUNTS + 1)]).first()
    lost = losses([int(n or 0) for n in seen])
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(
        "block long, at int, learned boolean, n_tokens long, n_known long, base_score double, score double, "
        "waiting array<long>")])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs = BlockPairs(row, known)
                place, starts = pairs.places(), pairs.starts
                sizes = np.bincount(pairs.part, minlength=known.slices)
                answers = [(a, int(sizes[a["slice"]])) for a in row.answers]
                together = np.concatenate([_unpack(a["counts"], "int64", size) for a, size in answers])[place]
                alone = np.concatenate([_unpack(a["words"], "int64", size) for a, size in answers])[place]
                before = np.r_[0, alone[:-1]]
                before[starts] = known.texts
                new = together == 0
                chance = np.where(new, known.probability(alone), discounted(together, lost) / np.maximum(before, 1))
                base = np.log10((alone + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
                waits = new & (before > 0)
                many = np.add.reduceat(waits, starts, dtype=np.int64)
                yield pd.DataFrame({
                    "id": pd.Series(list(row.ids), dtype=object), "block": row.block, "at": np.arange(len(starts)),
                    "learned": np.asarray(row.learned, bool), "n_tokens": pairs.sizes,
                    "n_known": np.add.reduceat(alone > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts),
                    "waiting": pd.Series(np.split(pairs.first[place[waits]], np.cumsum(many)[:-1]), dtype=object)})

    answers = (merged.where("block is not null").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("slice", "counts", "words"))).alias("answers")))
    scored = staged(blocks.drop("counts").join(answers, "block").mapInPandas(score, schema), "texts-before-backoff")
    weights = staged(backoff_weights(merged, lost), "backoff-weights")
    waiting = scored.select("block", "at", F.explode("waiting").alias("first"))
    backed = waiting.join(weights, "first").groupBy("block", "at").agg(F.sum(F.log10("weight")).alias("backoff"))
    return scored.join(backed, ["block", "at"], "left").select(
        "id", "learned", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    out = text_scores(read_table(spark, folder, "documents"), ~held_out)
    return out.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                      "train_tokens", "base_score", "score")
