"""Removal of shared passages by pairwise line alignment.

A run is a stretch of lines with just enough words to be deleted.  Every run that
several documents hold links each holder to the first one, so a run makes as many
links as it has holders, however common it is.  All lines of a longer passage lie
in its runs, and so each of them has a partner to be aligned with.

The two documents of a link are aligned with patience diff: lines that are unique
in both are put in their longest common order, and the gaps between them are
aligned in the same way.  Blocks of aligned lines are deleted from the later
document, unless they are only a few words long.  Passages that are doubled or
stand in another order have no place in an alignment; their runs are looked up.

The later document is the one with the larger id.  Runs start and end with lines
that are not blank.
Null texts have no lines.  Rows equal in id and text are one document.  An empty
table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import read_table

MIN_BLOCK_WORDS = 10


def patience_pairs(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned positions (in a, in b) of two line sequences, in order."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at_b = {line: k for k, line in enumerate(b[b0:b1], b0) if once_b[line] == 1}
        common = [(k, at_b[line]) for k, line in enumerate(a[a0:a1], a0) if once_a[line] == 1 and line in at_b]
        # longest run of anchors that keep their order in both
        tops: list[int] = []
        piles: list[int] = []
        before: list[int | None] = []
        for k, (_, j) in enumerate(common):
            pile = bisect_left(tops, j)
            before.append(piles[pile - 1] if pile else None)
            if pile == len(tops):
                tops.append(j)
                piles.append(k)
            else:
                tops[pile], piles[pile] = j, k
        anchor = piles[-1] if piles else None
        end = (a1, b1)
        while anchor is not None:
            i, j = common[anchor]
            todo.append((i, end[0], j, end[1]))
            end = (i, j)
            anchor = before[anchor]
        if end != (a1, b1):
            todo.append((a0, end[0], b0, end[1]))
    return sorted(pairs)


def least_runs(lines: Sequence[int], words: Sequence[int], least: int) -> list[tuple[int, int, int]]:
    """Runs as (hash, first line, last line): from each line on, and up to each line, the shortest with enough words."""
    lines, least = np.asarray(lines, dtype="int64"), max(least, 1)
    total = np.r_[0, np.cumsum(words, dtype="int64")]
    own = np.flatnonzero(np.diff(total))
    last = np.searchsorted(total, total[own] + least) - 1
    first = np.searchsorted(total, total[own + 1] - least, "right") - 1
    spans = {*zip(own.tolist(), last.tolist()), *zip(first.tolist(), own.tolist())}
    return [(xxhash.xxh64_intdigest(lines[i:k + 1].tobytes()) >> 1, i, k)
            for i, k in spans if i >= 0 and k < len(lines)]


def shared_blocks(later: Sequence[int], earlier: Sequence[int], words: Sequence[int], least: int) -> list[int]:
    """Lines of the later document in blocks of at least ``least`` words that the earlier one holds too."""
    deleted, block = set(), []
    for i, j in [*patience_pairs(later, earlier), (-1, -1)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(words[k] for k, _ in block) >= least:
                deleted.update(k for k, _ in block)
            block = []
        block.append((i, j))
    held = set(earlier)
    if any(words[k] and line in held for k, line in enumerate(later) if k not in deleted):
        # a run with a line that only the earlier document has is in no block, whatever its words
        count = dict(zip(later, words))
        runs = {run for run, _, _ in least_runs(earlier, [count.get(line, least) for line in earlier], least)}
        for run, first, last in least_runs(later, words, least):
            if run in runs:
                deleted.update(range(first, last + 1))
    return sorted(deleted)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Lines to delete: (doc_id, text_hash, lines) for the documents that have any."""
    split = F.split(F.col(text_col).cast("string"), "\n")
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")).alias("doc"),
        F.transform(split, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform(split, lambda x: F.when(F.trim(x) == "", 0).otherwise(F.size(F.split(F.trim(x), " +")))).alias("words"))
    lines = staged(lines, "document-lines")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["runs"] = [list({run for run, _, _ in least_runs(a, w, min_words)})
                             for a, w in zip(batch["lines"], batch["words"])]
            yield batch[["doc_id", "text_hash", "runs"]]

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    held = staged(lines.select("doc.*", "lines", "words")
                  .mapInPandas(runs, f"doc_id {id_type}, text_hash long, runs array<long>")
                  .select(F.struct("doc_id", "text_hash").alias("doc"), F.explode("runs").alias("run")), "document-runs")
    first = (held.groupBy("run").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last"))
             .where(F.col("earlier") != F.col("last")).drop("last"))
    first = staged(first, "first-holders")
    links = staged(held.join(first, "run").where(F.col("doc") != F.col("earlier"))
                   .select("doc", "earlier").distinct(), "document-links")
    one = lines.select("doc", "lines", "words").distinct()
    other = one.select(F.col("doc").alias("earlier"), F.col("lines").alias("earlier_lines"))
    pairs = links.join(other, "earlier").join(one, "doc").select("doc", "lines", "earlier_lines", "words")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [shared_blocks(a.tolist(), b.tolist(), w, min_words)
                   for a, b, w in zip(batch["lines"], batch["earlier_lines"], batch["words"])]
            found = [k for k, deleted in enumerate(cut) if deleted]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[found], "text_hash": batch["text_hash"].iloc[found],
                                "lines": pd.Series([cut[k] for k in found], dtype=object, index=batch.index[found])})

    aligned = pairs.select("doc.*", "lines", "earlier_lines", "words").mapInPandas(
        align, f"doc_id {id_type}, text_hash long, lines array<int>")
    return aligned.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("lines")))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Every document as (doc_id, text, n_lines, n_deleted), without the blocks that an earlier one holds."""
    cuts = staged(repeated_lines(docs, id_col, text_col, min_words), "repeated-lines")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    same = rows["doc_id"].eqNullSafe(cuts["doc_id"]) & (F.xxhash64(rows["text"]) == cuts["text_hash"])
    joined = rows.join(cuts, same, "left").select(rows["doc_id"], "text", "lines")
    split = F.split("text", "\n")
    kept = F.array_join(F.filter(split, lambda _, k: ~F.array_contains("lines", k)), "\n")
    return joined.select("doc_id", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_deleted"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the lines deleted as repeats and a digest of the text that is left."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_deleted", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("kept_chars"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
