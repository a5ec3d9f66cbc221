"""Exact de-duplication with a two-pass Bloom filter.

The first pass marks, for every text hash, its places in a bit table and keeps
the places that at least two rows have marked.  A hash whose places are all
kept is possibly repeated.  In the second pass only those rows are shuffled and
compared by SHA-256; all others pass straight through.

Null texts count as empty.  Rows that share an id and a text are one document
and stay or go together.  Of equal texts the largest id stays; rows without an
id stay only where no copy has one.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import read_table

SEGMENT_BITS = 1 << 20
PROBES = 4


def _places(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Bit places of each hash, all within one segment: array of (hash, probe)."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(40)) | np.uint64(1)
    probe = np.arange(PROBES, dtype=np.uint64)
    inside = ((h >> np.uint64(20))[:, None] + probe * step[:, None]) & np.uint64(SEGMENT_BITS - 1)
    segment = (h & np.uint64(0xFFFFF)) % np.uint64(segments)
    return segment[:, None] * np.uint64(SEGMENT_BITS) + inside


def repeated_filter(hashes: DataFrame, bits_per_row: int = 12, max_mb: int = 128) -> tuple[np.ndarray, int]:
    """Bit table of the places that two or more rows of the one-column table have marked.

    Its size follows the row count up to ``max_mb``, which bounds what is
    broadcast.  Beyond about 90 million rows the table fills up: more rows count
    as possibly repeated and are shuffled, and the result stays the same.
    """
    wanted = -(-hashes.count() * bits_per_row // SEGMENT_BITS)
    segments = int(min(max(1, wanted), max_mb * 8 * 1024 * 1024 // SEGMENT_BITS))
    name = hashes.columns[0]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, times = np.unique(_places(batch[name].to_numpy(), segments), return_counts=True)
            segment = (places // SEGMENT_BITS).astype(np.int64)
            inside = ((places % SEGMENT_BITS) * 2 + (times > 1)).astype(np.uint32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]]) if len(segment) else []
            yield pd.DataFrame({"segment": segment[starts],
                                "places": [part.tobytes() for part in np.split(inside, starts[1:])]
                                if len(segment) else []})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, marks = None, np.zeros(SEGMENT_BITS, np.uint8)
        for batch in batches:
            for segment, places in zip(batch["segment"], batch["places"]):
                if segment != current:
                    if current is not None:
                        yield pd.DataFrame({"segment": [current], "bits": [np.packbits(marks > 1).tobytes()]})
                    current = segment
                    marks[:] = 0
                coded = np.frombuffer(places, np.uint32)
                inside = coded >> 1
                marks[inside] = np.minimum(marks[inside] + 1 + (coded & 1), 2)
        if current is not None:
            yield pd.DataFrame({"segment": [current], "bits": [np.packbits(marks > 1).tobytes()]})

    marked = hashes.mapInPandas(mark, "segment long, places binary")
    merged = (marked.repartition("segment").sortWithinPartitions("segment")
              .mapInPandas(merge, "segment long, bits binary"))
    table = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1), segments


def possibly_repeated(spark: SparkSession, hashes: DataFrame):
    """Column function that is true for every repeated hash of the table, and for few others."""
    table, segments = repeated_filter(hashes)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        places = _places(values.to_numpy(), segments)
        bits = shared.value[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)
        return pd.Series((bits & 1).all(axis=1))

    return test


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def _compared(docs: DataFrame, id_col: str, text_col: str):
    """Digest rows, the filter over them, and the groups among possibly repeated rows."""
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    digests = staged(digests.withColumn("text_hash", F.xxhash64("text_sha256")), "text-digests")
    test = possibly_repeated(docs.sparkSession, digests.select("text_hash"))
    flagged = digests.withColumn("maybe", test("text_hash"))
    groups = (flagged.where("maybe").groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return flagged, test, staged(groups, "equal-texts")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    flagged, _, groups = _compared(docs, id_col, text_col)
    compared = flagged.where("maybe").join(groups, "text_sha256")
    single = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return compared.select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256").union(single)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; only possibly repeated rows are shuffled."""
    _, test, groups = _compared(docs, id_col, text_col)
    maybe = test(F.xxhash64(text_digest(F.col(text_col))))
    candidates = docs.where(maybe)
    same_text = text_digest(candidates[text_col]) == groups["text_sha256"]
    kept = candidates.join(groups, same_text & candidates[id_col].eqNullSafe(groups["keep_id"]), "left_semi")
    return docs.where(~maybe).union(kept)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row stays and how many share its text."""
    return exact_groups(read_table(spark, folder, "documents"))
