"""Helpers shared by the corpus operators.

Totals per key are staged before they are joined back to their rows: a join with
a table on each side can be split where one key has very many rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the largest bit table, 16 MB.
MAX_BITS = 1 << 27


def hash_filter(hashes: DataFrame, bits_per_row: int) -> Callable[[Column], Column]:
    """Column function that is true for every hash of the one-column table of longs, and for few others.

    Each hash sets a bit in a constant table.  Its size follows the row count up
    to 16 MB; beyond, it fills up, and more hashes pass.
    """
    name, wanted, bits = hashes.columns[0], hashes.count() * bits_per_row, 1 << 12
    while bits < min(wanted, MAX_BITS):
        bits *= 2
    place = F.col(name).bitwiseAND(F.lit(bits - 1))
    rows = (hashes.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("value")).collect())
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["value"]
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def is_set(value: Column) -> Column:
        at = value.bitwiseAND(F.lit(bits - 1))
        return F.getbit(table[F.shiftright(at, 6)], at.bitwiseAND(F.lit(63)).cast("int")) == 1

    return is_set


def without_rows(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``rejected`` (doc_id, text_hash), a staged table.

    Rows that a bit table of the rejected ones rules out pass straight through;
    only the others are joined, so hardly any text of a document that stays is shuffled.
    """
    text_hash = F.xxhash64(F.col(text_col))
    maybe = hash_filter(rejected.select(F.xxhash64("doc_id", "text_hash").alias("key")), 16)(
        F.xxhash64(F.col(id_col), text_hash))
    gone = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash"))
    tested = docs.where(maybe)
    same = tested[id_col].eqNullSafe(gone["rejected_id"]) & (F.xxhash64(tested[text_col]) == gone["rejected_hash"])
    return docs.where(~maybe).union(tested.join(gone, same, "left_anti"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
