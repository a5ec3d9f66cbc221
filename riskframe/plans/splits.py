"""Row splits: stratified holdout, chronological holdout and k folds.

Membership depends only on the key, a seed and the data -- never on row
order or partitioning: rows are ranked by a seeded xxHash64 of the key (or by
time and key) with the bucketed global rank, and a rank cut decides the
split.  Exact class shares follow from ranking within each class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ranks import global_row_number, seeded_hash
from riskframe.sources.tables import KEY, LABEL, TIME, load_transactions

SEED = 42


def _before(order: Column, key: Column, cut) -> Column:
    """Whether a row comes before the cut (order value, key)."""
    return (order < F.lit(cut[0])) | ((order == F.lit(cut[0])) & (key < F.lit(cut[1])))


def stratified_assign(df: DataFrame, label: str = LABEL, valid_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Add ``split``: within each class the rows with the lowest hashes, round(share * n), are 'valid'.

    Only keys and labels are ranked, to find the hash at which each class is cut;
    the rows themselves are compared with it where they are.
    """
    narrow = df.select(KEY, label).withColumn("__h", seeded_hash(KEY, seed))
    sizes = narrow.groupBy(label).agg(F.floor(F.count(F.lit(1)) * valid_share + 0.5).alias("__cut"))
    ranked = global_row_number(narrow, "__h", tiebreak=[KEY], partition=[label], name="__r")
    cuts = ranked.join(sizes, label).where("__r = __cut").select(label, "__h", KEY).collect()
    valid = F.lit(False)
    for row in cuts:
        valid = valid | ((F.col(label) == row[0]) & _before(seeded_hash(KEY, seed), F.col(KEY), (row[1], row[2])))
    return df.withColumn("split", F.when(valid, "valid").otherwise("train"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 75/25 split of labelled transactions that keeps each class's share."""
    t = load_transactions(spark, folder, "train").select(KEY, LABEL)
    return stratified_assign(t).select(KEY, LABEL, "split")


def chronological_assign(df: DataFrame, time: str = TIME, train_share_num: int = 3, train_share_den: int = 4) -> DataFrame:
    """Add ``split``: the first floor(3n / 4) rows by (time, key) are 'train', the rest 'valid'."""
    n = df.count()
    ranked = global_row_number(df.select(time, KEY), time, tiebreak=[KEY], name="__r")
    cut = ranked.where(F.col("__r") == (train_share_num * n) // train_share_den).select(time, KEY).first()
    early = _before(F.col(time), F.col(KEY), cut) if cut else F.lit(True)
    return df.withColumn("split", F.when(early, "train").otherwise("valid"))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest three quarters of labelled transactions train, the rest validate."""
    t = load_transactions(spark, folder, "train").select(KEY, TIME)
    return chronological_assign(t).select(KEY, TIME, "split")


def kfold_assign_frame(df: DataFrame, k: int = 10, seed: int = SEED + 959) -> DataFrame:
    """Add ``fold`` 1..k: hash rank modulo k, so fold sizes differ by at most one."""
    h = df.withColumn("__h", seeded_hash(KEY, seed))
    ranked = global_row_number(h, "__h", tiebreak=[KEY], name="__r")
    return ranked.withColumn("fold", (F.col("__r") % k + 1).cast("int")).drop("__h", "__r")


def kfold_assign(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten shuffled, unstratified folds of near-equal size."""
    t = load_transactions(spark, folder, "train").select(KEY)
    return kfold_assign_frame(t, k).select(KEY, "fold")


# Reference SQL (DuckDB, tables as views under their names).
CHRONOLOGICAL_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT FROM txn_train)
SELECT TransactionID, TransactionDT,
  CASE WHEN ROW_NUMBER() OVER (ORDER BY TransactionDT, TransactionID) <= (3 * COUNT(*) OVER ()) // 4
       THEN 'train' ELSE 'valid' END AS split
FROM t
"""
