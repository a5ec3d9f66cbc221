"""Global ranks and running sums without funnelling rows through one task.

A window ordered over a whole table runs in a single task.  Instead rows are
split into ordered buckets by the first ordering column (bucket edges come
from a quantile sketch, so buckets hold similar numbers of rows), each bucket
is totalled (a small table: one row per bucket), the totals are prefix-summed,
and a window *within* each bucket finishes the job.  The result is exact; the
sketch only affects how evenly the work is spread.

One ordering value can hold a large share of the rows (a popular second, a
score many rows tie on).  The sketch then returns that value as several
edges.  Such a value is split further into sub-buckets by ranges of the first
tiebreak column, which orders rows within it, so it is spread over many tasks
while the bucket order still follows (order, *tiebreak).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Target rows per bucket; the bucket count also has a floor and a ceiling.
ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8
MAX_BUCKETS = 20_000
# A value returned as this many sketch edges or more (several buckets' worth of rows) is split.
HOT_EDGES = 2


def seeded_hash(key, seed: int) -> Column:
    """A portable 64-bit hash of a key and a seed (xxHash64), independent of row order."""
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key) if isinstance(key, str) else key)


def _bucket_column(df: DataFrame, order: str, n_rows: int, tiebreak: list[str] | None = None) -> DataFrame:
    n_buckets = max(MIN_BUCKETS, min(MAX_BUCKETS, n_rows // ROWS_PER_BUCKET))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    tmp = "__order_d"
    df = df.withColumn(tmp, F.col(order).cast("double"))
    edges = [float(e) for e in (df.agg(F.percentile_approx(tmp, probs, 10_000).alias("q")).first()["q"] or [])
             if e is not None]
    inner = sorted(set(edges))
    # a bucketizer needs at least one inner split; with no data any value will do
    splits = [float("-inf")] + (inner or [0.0]) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol="__base", handleInvalid="keep")
    out = bucketizer.transform(df).withColumn("__base", F.col("__base").cast("long"))
    hot = {v: edges.count(v) + 1 for v in inner if edges.count(v) >= HOT_EDGES}
    first = (tiebreak or [None])[0]
    numeric = first is not None and isinstance(df.schema[first].dataType, NumericType)
    if not hot or not numeric:
        return out.withColumn("__bucket", F.col("__base")).drop(tmp, "__base")
    # A hot value v is a left edge, so it opens bucket splits.index(v), which is [v, next edge).
    # Its rows get sub-buckets 0..m-1 by even ranges of the first tiebreak; the bucket's other
    # rows (all greater than v) get sub-bucket m.  Values the double cast merged are left whole.
    spread = max(hot.values()) + 1
    ranges = (out.filter(F.col(tmp).isin(list(hot)))
              .groupBy(F.col(tmp).alias("__v"))
              .agg(F.min(order).alias("__omin"), F.max(order).alias("__omax"),
                   F.min(F.col(first).cast("double")).alias("__lo"),
                   F.max(F.col(first).cast("double")).alias("__hi"))
              .filter(F.col("__omin") == F.col("__omax"))
              .collect())
    # one row per hot value, at most n_buckets rows: a bounded broadcast
    table = [(splits.index(r["__v"]), r["__v"], r["__lo"], r["__hi"], hot[r["__v"]]) for r in ranges]
    if not table:
        return out.withColumn("__bucket", F.col("__base")).drop(tmp, "__base")
    spark = df.sparkSession
    hot_df = spark.createDataFrame(table, "__base long, __v double, __lo double, __hi double, __m long")
    width = (F.col("__hi") - F.col("__lo")) / F.col("__m")
    tb = F.col(first).cast("double")
    inside = F.when(width > 0, F.least(F.floor((tb - F.col("__lo")) / width), F.col("__m") - 1)).otherwise(0)
    sub = (F.when(F.col("__v").isNull(), F.lit(0))
           .when(F.col(tmp) == F.col("__v"), F.coalesce(inside, F.lit(0)))
           .otherwise(F.col("__m")))
    out = out.join(F.broadcast(hot_df), "__base", "left")
    return (out.withColumn("__bucket", F.col("__base") * spread + sub.cast("long"))
            .drop(tmp, "__base", "__v", "__lo", "__hi", "__m"))


def bucketed_running_sum(df: DataFrame, order: str, weight: str | list[str], partition: list[str] | None = None,
                         tiebreak: list[str] | None = None, n_rows: int | None = None) -> DataFrame:
    """Add ``before`` (or ``before_<w>`` for several weights): the sum of the weights of rows
    strictly earlier in (order, *tiebreak) within each ``partition`` group."""
    weights = [weight] if isinstance(weight, str) else list(weight)
    names = ["before"] if isinstance(weight, str) else [f"before_{w}" for w in weights]
    partition = partition or []
    tiebreak = tiebreak or []
    if n_rows is None:
        n_rows = df.count()
    b = _bucket_column(df, order, n_rows, tiebreak)
    totals = b.groupBy(*partition, "__bucket").agg(*[F.sum(w).alias(f"__t{i}") for i, w in enumerate(weights)])
    prefix_w = Window.partitionBy(*partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*partition, "__bucket", *[
        F.coalesce(F.sum(f"__t{i}").over(prefix_w), F.lit(0)).alias(f"__p{i}") for i in range(len(weights))])
    local_w = (Window.partitionBy(*partition, "__bucket").orderBy(order, *tiebreak)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = b.select("*", *[F.coalesce(F.sum(w).over(local_w), F.lit(0)).alias(f"__l{i}")
                            for i, w in enumerate(weights)])
    out = local.join(F.broadcast(prefix), [*partition, "__bucket"], "left")
    return out.select(*[c for c in df.columns], *[
        (F.col(f"__p{i}") + F.col(f"__l{i}")).alias(n) for i, n in enumerate(names)])


def global_row_number(df: DataFrame, order: str, tiebreak: list[str] | None = None,
                      partition: list[str] | None = None, name: str = "row_number") -> DataFrame:
    """0-based position of each row in (order, *tiebreak) within ``partition`` groups."""
    one = "__one"
    ranked = bucketed_running_sum(df.withColumn(one, F.lit(1).cast("long")), order, one,
                                  partition=partition, tiebreak=tiebreak)
    return ranked.withColumnRenamed("before", name).drop(one)
