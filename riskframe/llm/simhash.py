"""Near-duplicates by SimHash, found with a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint of its hashed word shingles.  Fingerprints
that differ in at most three bits are linked.  Two such fingerprints agree on
at least two of five bit blocks, so distinct fingerprints are dealt by each pair
of blocks; within what meets there, an index over fingerprints in Gray order
finds the links: its nodes hold the bits that all fingerprints below share, a
bit held above is left out below, and a group is dropped as soon as the
differences gathered on the way down exceed the limit.

Null and empty texts have fingerprint zero and are linked like any other.
Copies share a fingerprint, which is indexed once.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import without_rows
from riskframe.llm.components import connected_components
from riskframe.session import staged
from riskframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK_WIDTHS = (13, 13, 13, 13, 12)
FANOUT = 16
#: Rows that meet in one part of a crowded bucket; two parts are searched at a time.
PART_ROWS = 4096
#: Dealt rows that one task searches.
ROWS_PER_TASK = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, text_hash, and fp, the fingerprint as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                       simhash(F.col(text_col).cast("string")).alias("fp"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over 64-bit codes for searches by Hamming distance."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        codes = codes[self.order]
        self.levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
        all_set = any_set = codes
        while len(all_set) > FANOUT:
            starts = np.arange(0, len(all_set), FANOUT)
            all_set = np.bitwise_and.reduceat(all_set, starts)
            any_set = np.bitwise_or.reduceat(any_set, starts)
            shared = ~(all_set ^ any_set)
            below, mask = self.levels[-1]
            self.levels[-1] = (below, mask & ~np.repeat(shared, FANOUT)[:len(mask)])
            self.levels.append((all_set, shared))

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) of positions whose codes differ in at most ``most`` bits."""
        values, masks = self.levels[-1]
        query = np.repeat(np.arange(len(queries)), len(values))
        node = np.tile(np.arange(len(values)), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            values, masks = self.levels[depth]
            apart = apart + np.bitwise_count((queries[query] ^ values[node]) & masks[node])
            near = apart <= most
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
                real = node < below
                query, node, apart = query[real], node[real], apart[real]
        return query, self.order[node]


def _merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link the smallest label of their group."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent = above
        label = parent[label]


def group_codes(codes: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """For each distinct code, the position of the first code of its linked group."""
    index, label = GrayIndex(codes), np.arange(len(codes))
    for start in range(0, len(codes), 512):
        query, code = index.search(codes[start:start + 512], most)
        label = _merge_labels(label, query + start, code)
    return label


def _links_within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each fingerprint of the sorted buckets to the first of its group."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.unique(rows["fp"].to_numpy()).view(np.uint64)
        root = codes[group_codes(codes)]
        far = root != codes
        return pd.DataFrame({"a": codes[far].view(np.int64), "b": root[far].view(np.int64)})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) >= 2 * PART_ROWS:
            last = (held[["bucket", "part"]] == held[["bucket", "part"]].iloc[-1]).all(axis=1)
            if not last.all():
                yield linked(held[~last])
                held = held[last]
    if held is not None and len(held):
        yield linked(held)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the bit limit, for a table of distinct ``fp``."""
    edges, at = [], 0
    for width in BLOCK_WIDTHS:
        edges.append(((1 << width) - 1) << at)
        at += width
    keys = []
    for k, (one, two) in enumerate(combinations(edges, 2)):
        mask = one | two
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(mask).cast("long"))))
    dealt = distinct.select("fp", F.explode(F.array(*keys)).alias("bucket"))
    crowded = (dealt.groupBy("bucket").count().where(F.col("count") > PART_ROWS)
               .select("bucket", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    crowded = staged(crowded, "crowded-buckets")
    # a crowded bucket is cut into parts, and every two parts meet once
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.least(own, other) * parts + F.greatest(own, other))
    rows = dealt.join(crowded, "bucket", "left").select("fp", "bucket", F.explode(meets).alias("part"))
    tasks = max(1, distinct.count() * len(keys) // ROWS_PER_TASK)
    return (rows.repartition(tasks, "bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInPandas(_links_within, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id and text_hash.

    ``component_id`` is the smallest id that can be reached over links; rows
    without an id take part but never name a group.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    named = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
             .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    named = staged(named, "fingerprint-roots")
    smallest = staged(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    groups = staged(named.join(smallest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all columns; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    later = staged(groups.where("doc_id <> component_id").select("doc_id", "text_hash"), "near-duplicates")
    return without_rows(docs, later, id_col, text_col)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
