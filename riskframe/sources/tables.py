"""Reading the raw exports.

Every export is a Parquet table in one folder.  Transactions may be delivered
twice (exact copies sharing a TransactionID); ``distinct_by_key`` removes those
copies without shuffling the wide rows when the copies are few.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import staged

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"


def table_path(folder: str, name: str) -> str:
    """Where one export lies in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def distinct_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in key are exact copies.

    First a key-only aggregate finds the keys delivered more than once (only
    the 8-byte key is shuffled, with map-side partial counts).  They are written
    once, so the planner knows their bytes: where they are few, rows of unique
    keys pass through a map-side join untouched and only copied rows are
    shuffled.  Rows without a key are not copies of each other and all stay.
    """
    repeated = staged(df.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key),
                      "repeated-keys")
    unique_rows = df.join(repeated, key, "left_anti")
    copied_rows = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return unique_rows.unionByName(copied_rows)


def load_transactions(spark: SparkSession, folder: str, which: str = "train",
                      distinct: bool = True) -> DataFrame:
    """Labelled (``train``) or unlabelled (``test``) transactions."""
    df = read_table(spark, folder, f"txn_{which}")
    return distinct_by_key(df) if distinct else df


def load_identity(spark: SparkSession, folder: str, which: str = "train") -> DataFrame:
    """Identity rows; the unlabelled file gets the labelled file's headers by position."""
    df = read_table(spark, folder, f"ident_{which}")
    if which != "train":
        names = read_table(spark, folder, "ident_train").columns
        df = df.toDF(*names)
    return df


def load_member_scores(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Stacked prediction files: member, TransactionID, isFraud."""
    df = read_table(spark, folder, "member_scores")
    return df.dropDuplicates(["member", KEY]) if distinct else df


def load_both_transactions(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct transactions of both files stacked by name (``isFraud`` null for unlabelled rows).

    When ``columns`` is given only those columns are read and de-duplicated,
    so the key shuffle carries narrow rows.
    """
    train = read_table(spark, folder, "txn_train")
    test = read_table(spark, folder, "txn_test")
    if columns is not None:
        train = train.select(*[c for c in columns if c in train.columns])
        test = test.select(*[c for c in columns if c in test.columns])
    return distinct_by_key(train.unionByName(test, allowMissingColumns=True))


def load_combined(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct transactions of both files with their identity rows left-joined on the key.

    Identity grows with the transactions, so the join is left to the planner
    (sort-merge with adaptive skew handling) rather than forced to broadcast.
    """
    ident_cols = None if columns is None else [c for c in columns if c == KEY or c.startswith("id_")
                                               or c in ("DeviceType", "DeviceInfo")]
    txn_cols = None if columns is None else [c for c in columns if c not in (ident_cols or []) or c == KEY]
    txn = load_both_transactions(spark, folder, txn_cols)
    ident = load_identity(spark, folder, "train").unionByName(load_identity(spark, folder, "test"))
    if ident_cols is not None:
        ident = ident.select(*ident_cols)
    return txn.join(ident, KEY, "left")
