"""Jobs without a SQL statement, checked against brute force, NumPy or their stated laws at scale 0.01."""

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from riskframe.plans import cleaning, columns, derive, profile, splits


def _both_amounts(folder):
    rows = duckdb.sql(f"SELECT TransactionID, TransactionAmt FROM (SELECT DISTINCT TransactionID, TransactionAmt "
                      f"FROM '{folder}/txn_train.parquet' UNION ALL SELECT DISTINCT TransactionID, TransactionAmt "
                      f"FROM '{folder}/txn_test.parquet')").fetchall()
    return {k: v for k, v in rows}


def test_quantile_bins_match_numpy(spark, sf01):
    amounts = _both_amounts(sf01)
    vals = np.array([v for v in amounts.values() if v is not None])
    edges = np.quantile(vals, np.linspace(0, 1, 16))
    inner = sorted(set(edges[1:-1]))
    got = {r.TransactionID: r.amt_bin for r in derive.amount_quantile_bins(spark, sf01).collect()}
    for k, v in amounts.items():
        want = None if v is None else int(sum(v > e for e in inner))
        assert got[k] == want


def test_quantile_edges_approx_within_rank_error(spark, sf01):
    vals = np.sort(np.array([v for v in _both_amounts(sf01).values() if v is not None]))
    n = len(vals)
    rows = derive.amount_quantile_bins_approx(spark, sf01).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 15))
    for r in rows:
        lo, hi = np.searchsorted(vals, r.edge, "left"), np.searchsorted(vals, r.edge, "right")
        target = r.k * n / 15
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert all(a.edge <= b.edge for a, b in zip(rows, rows[1:]))


def test_pca_laws(spark, sf01):
    pcs = np.array([(r.pc1, r.pc2) for r in derive.pca_project(spark, sf01).collect()])
    assert abs(pcs[:, 0].mean()) < 1e-8 and abs(pcs[:, 1].mean()) < 1e-8
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6
    assert pcs[:, 0].var() >= pcs[:, 1].var()


def test_pca_matches_numpy(spark, sf01):
    cols = [f"C{i}" for i in range(1, 15)]
    rows = duckdb.sql(f"SELECT DISTINCT TransactionID, {', '.join(cols)} FROM '{sf01}/txn_train.parquet'").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z.T))
    top = vecs[:, np.argsort(-vals)[:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    want = dict(zip(ids, z @ top))
    for r in derive.pca_project(spark, sf01).collect():
        assert np.allclose([r.pc1, r.pc2], want[r.TransactionID], atol=1e-6)


def test_null_group_pca_groups_and_one_column_groups(spark, sf01):
    out = derive.null_group_pca(spark, sf01)
    n_ids = spark.read.parquet(f"{sf01}/txn_train.parquet").select("TransactionID").union(
        spark.read.parquet(f"{sf01}/txn_test.parquet").select("TransactionID")).distinct().count()
    per_group = out.groupBy("grp").agg(F.count("*").alias("n")).collect()
    assert all(r.n == n_ids for r in per_group)
    assert out.filter(F.col("pc1").isNull()).count() == 0


def test_stratified_split_shares(spark, sf01):
    s = splits.stratified_split(spark, sf01)
    for r in s.groupBy("isFraud").agg(F.count("*").alias("n"), F.sum((F.col("split") == "valid").cast("int"))
                                      .alias("v")).collect():
        assert abs(r.v - 0.25 * r.n) <= 1
    again = {r.TransactionID: r.split for r in splits.stratified_split(spark, sf01).repartition(5).collect()}
    assert again == {r.TransactionID: r.split for r in s.collect()}


def test_kfold_sizes(spark, sf01):
    sizes = [r[1] for r in splits.kfold_assign(spark, sf01).groupBy("fold").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_correlation_matrix_bounds_and_count(spark, sf01):
    m = columns.correlation_matrix(spark, sf01)
    assert m.count() == 91 + 105 + 57291
    assert m.filter((F.col("r") < -1) | (F.col("r") > 1)).count() == 0


def test_clusters_inside_null_groups(spark, sf01):
    rows = columns.correlation_clusters(spark, sf01).collect()
    group_of = {r.column: r.null_group for r in rows}
    for r in rows:
        assert group_of[r.cluster] == r.null_group


def test_column_pruning_keeps_one_per_cluster(spark, sf01):
    rows = columns.column_pruning(spark, sf01).collect()
    kept = {}
    for r in rows:
        if r.keep:
            assert r.cluster not in kept
            kept[r.cluster] = r.column
    assert set(kept) == {r.cluster for r in rows}


def test_distinct_counts_approx_within_five_percent(spark, sf01):
    exact = {}
    for name in ("txn_train", "txn_test"):
        df = spark.read.parquet(f"{sf01}/{name}.parquet")
        exact[name] = df
    both = exact["txn_train"].unionByName(exact["txn_test"], allowMissingColumns=True)
    truth = {r.column: r.n_distinct for r in profile.exact_distinct_counts(both).collect()}
    for r in columns.distinct_counts_approx(spark, sf01).collect():
        t = truth[r.column]
        assert (r.approx_distinct == 0) if t == 0 else math.isclose(r.approx_distinct, t, rel_tol=0.05)


def test_ingest_identity_flags_orphans(spark, sf01):
    out = cleaning.ingest_identity(spark, sf01)
    total = sum(spark.read.parquet(f"{sf01}/ident_{w}.parquet").count() for w in ("train", "test"))
    assert out.count() == total
    assert out.filter("orphan").count() < total
