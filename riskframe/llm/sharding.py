"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a 64-bit key: the hash of the text, with the last 24
bits taken from the hash of the id, so that equal texts lie side by side and a
very large group of them can still be cut.  Splitters are found before any row
moves: each round counts the exact bytes below many candidate keys across all
partitions and narrows the interval around every splitter, until it is within
the tolerance.  Then the rows are exchanged once.

A document weighs the UTF-8 bytes of its text plus one; a null text weighs one.
Rows equal in id and text are kept and get slots of their own.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import free_name
from riskframe.session import staged
from riskframe.sources.tables import read_table

LOW, HIGH = -(1 << 63), (1 << 63) - 1
ID_BITS = (1 << 24) - 1


def order_key(id_col: Column, text: Column) -> Column:
    """The key that documents are sorted by."""
    return F.xxhash64(text).bitwiseAND(F.lit(~ID_BITS)).bitwiseOR(F.xxhash64(id_col).bitwiseAND(F.lit(ID_BITS)))


def weight(text: Column) -> Column:
    """Bytes that a document adds to its shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(1)


def weights_below(rows: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, for rows of (key, size)."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, n = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            cell = np.searchsorted(edges, batch["key"].to_numpy(), side="right")
            np.add.at(size, cell, batch["size"].to_numpy())
            np.add.at(n, cell, 1)
        full = np.flatnonzero(n)
        yield pd.DataFrame({"cell": full, "size": size[full], "n": n[full]})

    cells = (rows.select("key", "size").mapInPandas(count, "cell long, size long, n long")
             .groupBy("cell").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas())
    size, n = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    size[cells["cell"]] = cells["size"]
    n[cells["cell"]] = cells["n"]
    return size.cumsum()[:-1], n.cumsum()[:-1]


def find_splitters(rows: DataFrame, targets: list[float], miss: float, probes_each: int = 31) -> list[int]:
    """For each target, the key below which that many bytes lie, give or take ``miss``.

    Where no key comes so close, as one document is larger, the nearest is taken.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    span = [(LOW, 0, HIGH, total)] * len(targets)
    found: dict[int, int] = {}
    while len(found) < len(targets):
        probes = set()
        for k, (low, _, high, _) in enumerate(span):
            if k not in found:
                probes.update(low + (high - low) * i // (probes_each + 1) for i in range(1, probes_each + 1))
        probes = sorted(probes)
        below = np.array(weights_below(rows, probes)[0])
        for k, (low, under, high, over) in enumerate(span):
            if k in found:
                continue
            at = int(np.searchsorted(below, targets[k], side="right"))
            if at and probes[at - 1] > low:
                low, under = probes[at - 1], int(below[at - 1])
            if at < len(probes) and probes[at] < high:
                high, over = probes[at], int(below[at])
            span[k] = (low, under, high, over)
            key, off = min(((low, targets[k] - under), (high, over - targets[k])), key=lambda x: x[1])
            if off <= miss or high - low <= 1:
                found[k] = key
    return [found[k] for k in range(len(targets))]


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = 0.002, rows_per_task: int = 200_000) -> DataFrame:
    """All documents with their columns, plus ``shard`` and ``slot``, which replace columns of these names.

    Shards differ from equal bytes by about ``tolerance`` of their size.
    Documents heavier than that would make cuts coarse, so they are ordered and
    cut first, and the cuts among the others make up for the difference.
    ``slot`` numbers the rows of a shard from 0 without gaps.  Each shard is
    sorted by several tasks, whose number follows the row count.
    """
    key = order_key(F.col(id_col), F.col(text_col))
    rows = staged(docs.select(key.alias("key"), weight(F.col(text_col)).alias("size")), "shard-keys")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("size")).first()
    share = total / shards
    miss = share * tolerance
    pieces = max(1, -(-count // (rows_per_task * shards)))
    heavy, light = rows.where(F.col("size") > miss), rows.where(F.col("size") <= miss)

    heavy_total = heavy.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    heavy_cuts, heavy_at = [], [0] * (shards + 1)
    if heavy_total:
        heavy_cuts = find_splitters(heavy, [heavy_total * k / shards for k in range(1, shards)], miss)
        heavy_at = [0, *weights_below(heavy, heavy_cuts)[0].tolist(), heavy_total] if heavy_cuts else [0, heavy_total]
    # light bytes still wanted by each shard, spread evenly over its tasks
    wanted = [max(0.0, share - (heavy_at[k + 1] - heavy_at[k])) for k in range(shards)]
    targets = np.cumsum(np.repeat(wanted, pieces) / pieces)[:-1]
    light_cuts = sorted(find_splitters(light, targets.tolist(), miss / 2))

    heavy_edges, light_edges = np.array(heavy_cuts, np.int64), np.array(light_cuts, np.int64)
    n_heavy = np.diff([0, *weights_below(heavy, heavy_cuts)[1], heavy.count()]) if heavy_cuts else np.zeros(shards, int)
    n_light = np.diff([0, *weights_below(light, light_cuts)[1], light.count()]) if light_cuts else np.zeros(1, int)
    if shards == 1:
        n_heavy = np.array([heavy.count()])
    # ranges of a shard in slot order: its heavy rows, then its light ranges
    sizes = np.column_stack([n_heavy, n_light.reshape(shards, pieces)])
    starts = (np.cumsum(sizes, axis=1) - sizes).reshape(-1)

    @F.pandas_udf("range int, start long")
    def place(keys: pd.Series, size: pd.Series) -> pd.DataFrame:
        keys = keys.to_numpy()
        light_range = np.searchsorted(light_edges, keys, side="right")
        own = np.where(size.to_numpy() > miss, np.searchsorted(heavy_edges, keys, side="right") * (pieces + 1),
                       light_range // pieces * (pieces + 1) + light_range % pieces + 1)
        return pd.DataFrame({"range": own.astype(np.int32), "start": starts[own]})

    at, text_hash, order_by = (free_name(docs, name) for name in ("at", "text_hash", "order_key"))
    placed = docs.withColumns({order_by: key, text_hash: F.xxhash64(text_col), at: place(key, weight(F.col(text_col)))})
    order = Window.partitionBy(f"{at}.range").orderBy(order_by, id_col, text_hash)
    return placed.withColumns({
        "slot": (F.col(f"{at}.start") + F.row_number().over(order) - 1).cast("long"),
        "shard": F.floor(F.col(f"{at}.range") / (pieces + 1)).cast("int")}).drop(at, text_hash, order_by)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", weight(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "text")
    return balanced_shards(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
