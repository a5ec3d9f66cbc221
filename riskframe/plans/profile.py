"""Profiling jobs over the wide transaction and identity tables.

Per-column statistics are aggregates over column chunks (``operators.wide``):
each chunk reads only its columns, with map-side partial aggregation and a
single-row result, so only a few numbers per column reach the driver.  Value
and distinct counts explode (column, value) pairs and aggregate by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskframe.operators.wide import column_aggregates
from riskframe.session import scratch_path
from riskframe.sources.tables import LABEL, load_identity, load_transactions

# Columns whose value distribution is reported by ``value_counts``.
CATEGORICAL_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"] + [
    f"M{i}" for i in range(1, 10)
]


def null_count_rows(df: DataFrame, table: str) -> DataFrame:
    """Null count and share of every column of ``df`` (column-chunked aggregates)."""
    cols = df.columns
    rows, stats = column_aggregates(df, cols, lambda c: {"n": F.sum(F.col(c).isNull().cast("long"))})
    data = [(table, c, int(stats[c]["n"] or 0), (float(stats[c]["n"] or 0) / rows) if rows else None, i)
            for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        data, "tbl string, column string, null_count bigint, null_share double, __pos int")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the labelled transactions and labelled identity rows."""
    txn = null_count_rows(load_transactions(spark, folder, "train"), "txn_train")
    ident = null_count_rows(load_identity(spark, folder, "train"), "ident_train")
    return txn.unionByName(ident).drop("__pos")


def sparse_columns(spark: SparkSession, folder: str, cut: float = 0.85, high_cut: float = 0.90) -> DataFrame:
    """Drop list: columns whose null share is strictly above ``cut``."""
    counts = null_counts(spark, folder)
    drop = counts.filter(F.col("null_share") > cut).select(
        "tbl", "column", "null_share", (F.col("null_share") > high_cut).alias("over_90"))
    path = scratch_path(spark, "sparse_columns")
    drop.write.parquet(path)
    return spark.read.parquet(path)


def null_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Columns sharing one null count, in table order; groups over three columns are 'large'."""
    counts = null_count_rows(load_transactions(spark, folder, "train"), "txn_train")
    return (
        counts.groupBy("null_count")
        .agg(F.sort_array(F.collect_list(F.struct("__pos", "column"))).alias("s"))
        .select(
            "null_count",
            F.col("s.column").alias("columns"),
            F.size("s").cast("int").alias("n_columns"),
        )
        .withColumn("large", F.col("n_columns") > 3)
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts plus per-column non-null count, minimum and maximum."""
    df = load_transactions(spark, folder, "train")
    fields = df.schema.fields
    rows, stats = column_aggregates(df, df.columns, lambda c: {"n": F.count(c), "lo": F.min(c), "hi": F.max(c)})
    data = []
    for i, f in enumerate(fields):
        s = stats[f.name]
        numeric = isinstance(f.dataType, NumericType)
        text = isinstance(f.dataType, StringType)
        data.append((f.name, i + 1, rows, len(fields), int(s["n"]),
                     float(s["lo"]) if numeric and s["lo"] is not None else None,
                     float(s["hi"]) if numeric and s["hi"] is not None else None,
                     s["lo"] if text else None, s["hi"] if text else None))
    return spark.createDataFrame(data, "column string, position int, rows bigint, columns int, non_null bigint, "
                                       "min_num double, max_num double, min_text string, max_text string")


def _canonical_text(c, dtype):
    """Render a value as text so that equal values (0.0 and -0.0 included) give equal text."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def exact_distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of different non-null values per column of ``df``.

    Each task first drops the repeats within its batches, column by column.  The
    remaining (column index, value) pairs go through a two-level aggregate, so
    every column's distinct set is spread over the cluster instead of one task
    holding a set per column.
    """
    def different_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(column index, value as text) for the different non-null values of each batch."""
        for batch in batches:
            found = []
            for column in batch.columns:
                values = column.drop_null().unique()
                # adding zero makes -0.0 equal to 0.0
                found.append((pc.add(values, 0.0) if pa.types.is_floating(values.type) else values).cast(pa.string()))
            i = np.repeat(np.arange(len(found), dtype="int32"), [len(values) for values in found])
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.concat_arrays(found)], names=["i", "v"])

    fields = df.schema.fields
    plain = [F.col(f.name) if isinstance(f.dataType, (FloatType, DoubleType)) else F.col(f.name).cast("string") for f in fields]
    counts = (df.select(*plain).mapInArrow(different_values, "i int, v string").distinct()
              .groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = F.array(*[F.lit(f.name) for f in fields])
    idx = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("i"))
    return (
        idx.join(F.broadcast(counts), "i", "left")
        .select(names[F.col("i")].alias("column"),
                F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of different non-null values per labelled transaction column."""
    return exact_distinct_counts(load_transactions(spark, folder, "train", distinct=False))


def value_counts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Frequency of each value (null included) of categorical columns, ranked."""
    columns = columns or CATEGORICAL_COLUMNS
    df = load_transactions(spark, folder, "train").select(*columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = Window.partitionBy("column")
    ranked = Window.partitionBy("column").orderBy(F.desc("cnt"), F.asc_nulls_last("value"))
    return counts.select(
        "column", "value", "cnt",
        (F.col("cnt") / F.sum("cnt").over(per_col)).alias("share"),
        F.when(F.col("value").isNotNull(),
               F.col("cnt") / F.sum(F.when(F.col("value").isNotNull(), F.col("cnt"))).over(per_col)
               ).alias("share_non_null"),
        F.row_number().over(ranked).cast("int").alias("rnk"),
    )


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class weight: labelled negatives / labelled positives."""
    df = load_transactions(spark, folder, "train").select(LABEL)
    agg = df.agg(
        F.sum((F.col(LABEL) == 0).cast("long")).alias("negatives"),
        F.sum((F.col(LABEL) == 1).cast("long")).alias("positives"),
    ).select(F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
             F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"))
    return agg.withColumn(
        "weight", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).cast("double"))


# Reference SQL (DuckDB, tables as views under their names).
CLASS_WEIGHT_SQL = """
SELECT negatives, positives, CASE WHEN positives > 0 THEN negatives / positives END AS weight FROM (
  SELECT CAST(SUM(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS BIGINT) AS negatives,
         CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
  FROM (SELECT DISTINCT TransactionID, isFraud FROM txn_train))
"""

VALUE_COUNTS_SQL = (
    "WITH t AS (SELECT DISTINCT TransactionID, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM txn_train), "
    "n AS (SELECT COUNT(*) AS total FROM t), long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value FROM t" for c in CATEGORICAL_COLUMNS)
    + "), c AS (SELECT col, value, COUNT(*) AS cnt FROM long GROUP BY 1, 2) "
    'SELECT col AS "column", value, cnt, cnt / n.total AS share, '
    "CASE WHEN value IS NOT NULL THEN cnt / SUM(CASE WHEN value IS NOT NULL THEN cnt END) "
    "OVER (PARTITION BY col) END AS share_non_null, "
    "CAST(ROW_NUMBER() OVER (PARTITION BY col ORDER BY cnt DESC, value ASC NULLS LAST) AS INTEGER) AS rnk "
    "FROM c, n")
