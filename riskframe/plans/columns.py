"""Column selection jobs: correlations, correlation clusters and the keep list.

Pair statistics for a family come from one moment pass over the table
(``pair_moments``); the correlation table holds one row per column pair, so
its size is bounded by the schema, not the data.  Clustering works on that
pair table: connected components of at most a few hundred column names are
found on the driver, which only ever sees per-column statistics.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.moments import column_summaries, pair_moments, pearson_from_moments
from riskframe.plans.profile import _canonical_text, exact_distinct_counts
from riskframe.session import scratch_path, staged
from riskframe.sources.tables import LABEL, load_transactions, read_table

FAMILIES = {"C": [f"C{i}" for i in range(1, 15)], "D": [f"D{i}" for i in range(1, 16)],
            "V": [f"V{i}" for i in range(1, 340)]}


def _pairs(df: DataFrame, groups: list[list[str]], by: str | None = None, means: dict | None = None) -> DataFrame:
    m = pearson_from_moments(pair_moments(df, groups, by, means))
    return m.filter(F.col("i") < F.col("j"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair within the C, D and V families over rows where both are present."""
    cols = [c for f in FAMILIES.values() for c in f]
    t = load_transactions(spark, folder, "train").select(*cols)
    out = _pairs(t, list(FAMILIES.values()))
    return out.select("a", "b", F.col("n").cast("bigint").alias("n"), "r")


def correlation_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each C and D pair within each fraud class."""
    cols = FAMILIES["C"] + FAMILIES["D"]
    t = load_transactions(spark, folder, "train").select(LABEL, *cols)
    out = _pairs(t, [FAMILIES["C"], FAMILIES["D"]], by=LABEL)
    return out.select(F.col("by").cast("int").alias("label"), "a", "b", F.col("n").cast("bigint").alias("n"), "r")


def _components(nodes: list[str], edges: list[tuple[str, str]]) -> dict[str, str]:
    """Connected components; each node maps to the first node (in ``nodes`` order) of its component."""
    parent = {n: n for n in nodes}
    order = {n: i for i, n in enumerate(nodes)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if order[ra] < order[rb]:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {n: find(n) for n in nodes}


def cluster_families(df: DataFrame, families: list[list[str]], threshold: float = 0.8) -> list[list[dict]]:
    """Null groups and correlation clusters within each family (one dict per column), from two passes over the rows."""
    stats = column_summaries(df, [c for columns in families for c in columns])
    groups: list[dict[int, list[str]]] = [{} for _ in families]
    for of_family, columns in zip(groups, families):
        for c in columns:
            of_family.setdefault(stats[c]["nulls"], []).append(c)
    pairs = _pairs(df, [members for of_family in groups for members in of_family.values()],
                   means={c: s["mean"] for c, s in stats.items()})
    links = pairs.filter(F.abs(F.col("r")) > threshold).select("a", "b").collect()
    out = []
    for of_family, columns in zip(groups, families):
        own = set(columns)
        comp = _components(columns, [(r["a"], r["b"]) for r in links if r["a"] in own])
        sizes = Counter(comp.values())
        out.append([{"column": c, "null_count": int(n), "null_group": members[0], "cluster": comp[c],
                     "cluster_size": sizes[comp[c]]} for n, members in of_family.items() for c in members])
    return out


def cluster_family(df: DataFrame, columns: list[str], threshold: float = 0.8) -> list[dict]:
    """Null groups and correlation clusters of ``columns`` (one dict per column)."""
    return cluster_families(df, [columns], threshold)[0]


def correlation_clusters(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """V columns clustered by |r| > threshold within each null group."""
    t = load_transactions(spark, folder, "train").select(*FAMILIES["V"])
    rows = cluster_family(t, FAMILIES["V"], threshold)
    return spark.createDataFrame([(r["column"], r["null_group"], r["cluster"], r["cluster_size"]) for r in rows],
                                 "column string, null_group string, cluster string, cluster_size int")


def pruning_table(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Clusters of the V, C and D columns of a transaction table, and which column of each to keep."""
    # written rather than cached: each pass then reads only its own columns
    t = staged(df.select(*[c for f in FAMILIES.values() for c in f]), "pruning-columns")
    distinct = {r["column"]: r["n_distinct"] for r in exact_distinct_counts(t).collect()}
    rows = []
    for fam, info in zip(FAMILIES, cluster_families(t, list(FAMILIES.values()), threshold)):
        best: dict[str, str] = {}
        for r in info:
            cur = best.get(r["cluster"])
            if cur is None or distinct[r["column"]] > distinct[cur]:
                best[r["cluster"]] = r["column"]
        for r in info:
            rows.append((r["column"], fam, r["null_count"], r["null_group"], r["cluster"],
                         int(distinct[r["column"]]), best[r["cluster"]] == r["column"]))
    return df.sparkSession.createDataFrame(rows, "column string, family string, null_count bigint, null_group string, "
                                                 "cluster string, distinct_count bigint, keep boolean")


def column_pruning(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Keep each correlation cluster's most varied column in the V, C and D families.

    The keep and drop lists are written as tables under the checkpoint folder.
    """
    out = pruning_table(load_transactions(spark, folder, "train"), threshold)
    base = scratch_path(spark, "column_pruning")
    out.filter("keep").select("column").write.parquet(f"{base}/keep")
    out.filter("not keep").select("column").write.parquet(f"{base}/drop")
    return out


def pruned_columns(spark: SparkSession, folder: str, threshold: float = 0.8) -> list[str]:
    """The drop list of ``column_pruning`` (statistics only reach the driver)."""
    return [r["column"] for r in column_pruning(spark, folder, threshold).filter("not keep").collect()]


def log_histogram(spark: SparkSession, folder: str, width: float = 0.25) -> DataFrame:
    """Histogram of ln(amount) per fraud class."""
    t = load_transactions(spark, folder, "train").select(LABEL, "TransactionAmt").filter(F.col("TransactionAmt") > 0)
    x = F.log(F.col("TransactionAmt"))
    binned = t.select(LABEL, F.floor(x / width).cast("int").alias("bin"))
    counts = binned.groupBy(LABEL, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    totals = binned.groupBy(LABEL).agg(F.count(F.lit(1)).alias("__tot"))
    out = counts.join(F.broadcast(totals), LABEL)
    return out.select(F.col(LABEL).cast("int"), "bin", (F.col("bin") * width).alias("lo"),
                      (F.col("bin") * width + width).alias("hi"), "cnt",
                      (F.col("cnt") / F.col("__tot")).alias("share"))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count, frauds, fraud rate and mean amount per (week, D1 / 30) cell."""
    t = load_transactions(spark, folder, "train").select(LABEL, "TransactionDT", "D1", "TransactionAmt")
    cells = t.select(F.floor(F.col("TransactionDT") / 604800).cast("bigint").alias("x_bin"),
                     F.floor(F.col("D1") / 30).cast("bigint").alias("y_bin"), LABEL, "TransactionAmt")
    return cells.groupBy("x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col(LABEL) == 1).cast("long")).alias("frauds"),
        F.avg("TransactionAmt").alias("mean_amt")).select(
        "x_bin", "y_bin", "n", "frauds", (F.col("frauds") / F.col("n")).alias("fraud_rate"), "mean_amt")


def distinct_counts_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column of both transaction tables.

    Values are exploded to (column, value-as-text) pairs and one sketch per
    column is built with map-side partial aggregation, so each task holds one
    sketch per column and the shuffle carries sketches, not values.  The
    relative standard deviation is 1%, so a 5% error is five deviations.
    """
    train = read_table(spark, folder, "txn_train")
    test = read_table(spark, folder, "txn_test")
    both = train.unionByName(test, allowMissingColumns=True)
    fields = both.schema.fields
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _canonical_text(F.col(f.name), f.dataType).alias("v"))
        for i, f in enumerate(fields)])).alias("p")
    est = (both.select(pairs).select("p.*").groupBy("i")
           .agg(F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct")))
    names = F.array(*[F.lit(f.name) for f in fields])
    idx = spark.range(len(fields)).select(F.col("id").cast("int").alias("i"))
    return idx.join(F.broadcast(est), "i", "left").select(
        names[F.col("i")].alias("column"), F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


# Reference SQL (DuckDB, tables as views under their names).
LOG_HISTOGRAM_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud, TransactionAmt FROM txn_train WHERE TransactionAmt > 0),
     b AS (SELECT isFraud, CAST(floor(ln(TransactionAmt) / 0.25) AS INTEGER) AS bin FROM t)
SELECT isFraud, bin, bin * 0.25 AS lo, bin * 0.25 + 0.25 AS hi, COUNT(*) AS cnt,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY isFraud) AS share
FROM b GROUP BY isFraud, bin
"""

DENSITY_GRID_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud, TransactionDT, D1, TransactionAmt FROM txn_train)
SELECT CAST(floor(TransactionDT / 604800) AS BIGINT) AS x_bin, CAST(floor(D1 / 30) AS BIGINT) AS y_bin,
  COUNT(*) AS n, CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS frauds,
  SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS fraud_rate, AVG(TransactionAmt) AS mean_amt
FROM t GROUP BY 1, 2
"""
