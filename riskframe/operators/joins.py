"""Joins of fact rows to statistics tables.

Group statistics (means, modes, frequencies, dictionaries) have one row per key
value.  They are written once, so the planner knows their bytes: it broadcasts a
small table and shuffles a large one, where adaptive execution splits skewed
keys (one card group can hold a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.session import staged

#: Rows of a wide table that one task of a join takes at most on average.
ROWS_PER_TASK = 50_000


def lookup_join(df: DataFrame, stats: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``df`` to a statistics table; the planner chooses the join by the table's size."""
    return df.join(staged(stats, "statistics"), on, how)


def wide_join(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join rows of hundreds of columns to a table with the same key.

    A large table is dealt to as many tasks as its rows need; the session's fixed
    number of shuffle partitions would give each task more to read as the table grows.
    """
    tasks = df.select(key).count() // ROWS_PER_TASK
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(tasks, key)
    return df.join(other, key, how)
