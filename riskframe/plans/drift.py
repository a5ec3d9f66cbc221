"""How far columns move between the labelled data and the later, unlabelled data.

All columns go through one count per (column, value) and side.  Distances of
numbers need running counts in value order: the counted values are cut into
ranges, and totals of whole ranges are added to the running counts within each,
so that no column is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import KEY, LABEL, TIME, load_identity, load_transactions


def _value_counts(df: DataFrame, columns: list[str], text: set[str], side: str) -> DataFrame:
    """(column, number, text, train, test): how often each value occurs; nulls and NaN are one value."""
    values = [F.struct(F.lit(c).alias("column"),
                       (F.lit(None) if c in text else F.nanvl(F.col(c).cast("double"), F.lit(None))).cast("double").alias("number"),
                       (F.col(c).cast("string") if c in text else F.lit(None).cast("string")).alias("text")) for c in columns]
    counts = df.select(F.explode(F.array(*values)).alias("v")).groupBy("v.column", "v.number", "v.text").count()
    n = F.col("count")
    return counts.select("column", "number", "text", *[(n if s == side else F.lit(0)).cast("long").alias(s) for s in ("train", "test")])


def column_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: null shares, share of unseen values, and the distance of both distributions.

    For numbers the distance is the largest difference of the cumulative shares,
    for text half the summed difference of the values' shares.  It is null where a
    side has no values.
    """
    text = {c for c, kind in train.dtypes if kind == "string"}
    counts = _value_counts(train, columns, text, "train").union(_value_counts(test, columns, text, "test"))
    counts = counts.groupBy("column", "number", "text").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    ranged = counts.repartitionByRange("column", "number", "text").withColumn("range", F.spark_partition_id())
    counts = staged(ranged, "value-counts")

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sides = counts.groupBy("column").agg(
        F.sum("train").alias("rows_train"), F.sum("test").alias("rows_test"),
        F.sum(F.when(present, F.col("train")).otherwise(0)).alias("n_train"),
        F.sum(F.when(present, F.col("test")).otherwise(0)).alias("n_test"),
        F.sum(F.when(present & (F.col("train") == 0), F.col("test")).otherwise(0)).alias("unseen"))
    # one row per column
    sides = staged(sides, "column-totals")

    values = counts.where(present)
    ranges = values.groupBy("column", "range").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("column", "range", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before")
                                                for s in ("train", "test")])
    so_far = Window.partitionBy("column", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = values.select("*", F.sum("train").over(so_far).alias("train_here"), F.sum("test").over(so_far).alias("test_here"))
    shares = running.join(ranges, ["column", "range"]).join(sides.select("column", "n_train", "n_test"), "column")

    def apart(a, b):
        return F.abs(F.try_divide(a, F.col("n_train")) - F.try_divide(b, F.col("n_test")))

    distance = shares.groupBy("column").agg(
        F.max(apart(F.col("train_before") + F.col("train_here"), F.col("test_before") + F.col("test_here"))).alias("numbers"),
        (F.sum(apart(F.col("train"), F.col("test"))) / 2).alias("texts"))
    is_text = F.col("column").isin(sorted(text))
    return sides.join(distance, "column", "left").select(
        "column", F.when(is_text, "text").otherwise("number").alias("kind"),
        (1 - F.try_divide("n_train", "rows_train")).alias("null_share_train"),
        (1 - F.try_divide("n_test", "rows_test")).alias("null_share_test"),
        F.try_divide("unseen", "n_test").alias("unseen_share"),
        F.least(F.when(is_text, F.col("texts")).otherwise(F.col("numbers")), F.lit(1.0)).alias("drift"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every transaction and identity column from the labelled to the unlabelled tables."""
    parts = []
    for load in (load_transactions, load_identity):
        train, test = load(spark, folder, "train"), load(spark, folder, "test")
        parts.append(column_drift(train, test, [c for c in train.columns if c not in (KEY, TIME, LABEL)]))
    return parts[0].unionByName(parts[1])


_TEXT_COLUMNS = {
    "txn": ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", *[f"M{i}" for i in range(1, 10)]],
    "ident": [*[f"id_{i}" for i in (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)], "DeviceType", "DeviceInfo"]}
_LONG_SQL = " UNION ALL ".join(
    f"""SELECT 'number' AS kind, "column", side, CASE WHEN NOT isnan(v) THEN v END AS v, NULL::VARCHAR AS t FROM
    (UNPIVOT (SELECT side, CAST(COLUMNS(* EXCLUDE (side, {', '.join(text)})) AS DOUBLE) FROM {table})
     ON COLUMNS(* EXCLUDE (side)) INTO NAME "column" VALUE v) UNION ALL
    SELECT 'text', "column", side, NULL, v FROM
    (UNPIVOT (SELECT side, {', '.join(text)} FROM {table}) ON COLUMNS(* EXCLUDE (side)) INTO NAME "column" VALUE v)"""
    for table, text in _TEXT_COLUMNS.items())
FEATURE_DRIFT_SQL = f"""
WITH txn AS (
  SELECT 0 AS side, * EXCLUDE (TransactionID, TransactionDT, isFraud) FROM (SELECT DISTINCT ON (TransactionID) * FROM txn_train)
  UNION ALL BY NAME
  SELECT 1 AS side, * EXCLUDE (TransactionID, TransactionDT) FROM (SELECT DISTINCT ON (TransactionID) * FROM txn_test)),
ident AS (SELECT * EXCLUDE (TransactionID) FROM (SELECT 0 AS side, * FROM ident_train UNION ALL SELECT 1, * FROM ident_test)),
size AS (SELECT 'txn' AS tbl, count(*) FILTER (side = 0) AS r0, count(*) FILTER (side = 1) AS r1 FROM txn
         UNION ALL SELECT 'ident', count(*) FILTER (side = 0), count(*) FILTER (side = 1) FROM ident),
names AS (SELECT unnest({[*_TEXT_COLUMNS['ident'], *[f'id_{i:02d}' for i in range(1, 39)]]}) AS "column"),
long AS ({_LONG_SQL}),
c AS (SELECT kind, "column", v, t, count(*) FILTER (side = 0) AS c0, count(*) FILTER (side = 1) AS c1
      FROM long WHERE v IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(c0) OVER col AS n0, sum(c1) OVER col AS n1, sum(c0) OVER upto AS u0, sum(c1) OVER upto AS u1 FROM c
      WINDOW col AS (PARTITION BY "column"), upto AS (PARTITION BY "column" ORDER BY v, t))
SELECT "column", kind, 1 - any_value(n0) / any_value(r0) AS null_share_train, 1 - any_value(n1) / any_value(r1) AS null_share_test,
  sum(c1) FILTER (c0 = 0) AS x, coalesce(x, 0) / nullif(any_value(n1), 0) AS unseen_share,
  CASE WHEN any_value(n0) > 0 AND any_value(n1) > 0 THEN
    CASE kind WHEN 'text' THEN sum(abs(c0 / n0 - c1 / n1)) / 2 ELSE max(abs(u0 / n0 - u1 / n1)) END END AS drift
FROM s JOIN size ON tbl = CASE WHEN "column" IN (SELECT "column" FROM names) THEN 'ident' ELSE 'txn' END
GROUP BY "column", kind
"""
