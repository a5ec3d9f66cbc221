"""Operators on small rows built here: group features, encoders, ranks, metrics and blends."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.operators import boosting, groups, joins, metrics, moments
from riskframe.operators.moments import pair_moments, pearson_from_moments, top_components
from riskframe.operators.ranks import global_row_number
from riskframe.plans import columns, models
from riskframe.plans.models import stopping_round
from riskframe.plans.profile import exact_distinct_counts
from riskframe.plans.scores import CASCADE_CHAINS, cascade_weights


def test_group_ratios(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (2, 1, 20.0), (3, 1, 30.0), (4, 2, 7.0), (5, 3, 5.0), (6, 3, 5.0),
                                (7, None, 4.0), (8, 1, None)], "TransactionID long, k long, x double")
    out = groups.ratios_to_groups(df, [("x", "k", "mean", "m"), ("x", "k", "std", "s")])
    got = {r.TransactionID: (r.m, r.s) for r in out.collect()}
    assert [round(got[i][0], 6) for i in (1, 2, 3)] == [0.5, 1.0, 1.5]
    assert [round(got[i][1], 6) for i in (1, 2, 3)] == [1.0, 2.0, 3.0]
    assert got[4][1] is None and got[5][1] is None and got[6][1] is None
    assert got[7] == (None, None) and got[8] == (None, None)


def test_group_mode_null_can_win_and_ties(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 1, 1.0), (3, 1, 2.0), (4, 2, None), (5, 2, None), (6, 2, 5.0),
                                (7, 3, 3.0), (8, 3, 4.0)], "TransactionID long, k long, c double")
    out = groups.group_mode(df, "k", ["c"])
    got = {r.TransactionID: r.c for r in out.collect()}
    assert [got[i] for i in range(1, 9)] == [1.0, 1.0, 1.0, None, None, None, 3.0, 3.0]
    filled = {r.TransactionID: r.c for r in groups.impute_mode(out, ["c"]).collect()}
    assert filled[4] == 1.0


def test_frequency_and_label_codes(spark):
    df = spark.createDataFrame([(1, "T"), (2, "F"), (3, None), (4, "z"), (5, "T"), (6, "-1")],
                               "TransactionID long, c string")
    fe = {r.TransactionID: r.c_FE for r in groups.frequency_encode(df, ["c"]).collect()}
    assert fe[1] == 0.4 and fe[3] is None and fe[6] == -1.0
    le = {r.TransactionID: r.c for r in groups.label_encode(df, ["c"]).collect()}
    assert [le[i] for i in (1, 2, 3, 4, 6)] == [2, 1, 3, 4, 0]


def test_collapse_rare_keeps_nulls(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["a", "a", "b", None, "A"])], "TransactionID long, d string")
    got = [r.d for r in groups.collapse_rare(df, "d", 2).orderBy("TransactionID").collect()]
    assert got == ["a", "a", "Others", None, "Others"]


def test_global_row_number_matches_sort(spark):
    rows = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "TransactionID long, t long").repartition(7)
    got = {r.TransactionID: r.rn for r in global_row_number(df, "t", tiebreak=["TransactionID"], name="rn").collect()}
    expected = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("m", 0.1, 0), ("m", 0.5, 0), ("m", 0.5, 1), ("m", 0.9, 1)], "g string, s double, y int")
    r = metrics.auc_by(df, ["g"], "s", "y").first()
    assert r.auc == 0.875 and r.n == 4 and r.positives == 2


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([("m", float(a), int(b)) for a, b in zip(s, y)], "g string, s double, y int")
    got = metrics.auc_by(df, ["g"], "s", "y").first().auc
    pos, neg = s[y == 1], s[y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got, brute, rel_tol=1e-12)


def test_pearson_matches_numpy_pairwise_complete(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=200)
    b = 2 * a + rng.normal(size=200)
    c = np.full(200, 3.0)
    a_null = a.copy()
    a_null[::7] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in zip(a_null, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    m = pearson_from_moments(pair_moments(df, [["a", "b", "c"]])).filter("i < j").collect()
    got = {(r.a, r.b): r.r for r in m}
    keep = ~np.isnan(a_null)
    assert math.isclose(got[("a", "b")], np.corrcoef(a[keep], b[keep])[0, 1], rel_tol=1e-9)
    assert got[("a", "c")] is None and got[("b", "c")] is None


def test_components_signed_by_largest_loading():
    cov = np.array([[2.0, -1.9], [-1.9, 2.0]])
    comps = top_components(cov, 2)
    for j in range(2):
        col = comps[:, j]
        assert col[np.argmax(np.abs(col))] > 0
    assert math.isclose(np.linalg.norm(comps[:, 0]), 1.0)


def test_cascade_final_weights():
    w1 = cascade_weights(CASCADE_CHAINS[1]["blends"])[CASCADE_CHAINS[1]["final"]]
    w2 = cascade_weights(CASCADE_CHAINS[2]["blends"])[CASCADE_CHAINS[2]["final"]]
    assert [round(x * 1728, 9) for x in w1] == [856, 31, 841]
    assert [round(x * 108, 9) for x in w2] == [46, 31, 31]


def test_stopping_round():
    assert stopping_round([0.5, 0.6, 0.6, 0.55, 0.58], 2) == (4, 2, True)
    assert stopping_round([0.5, 0.6, 0.7], 5) == (3, 3, False)


def test_value_frequencies_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "c string")
    total = groups.value_frequencies(df, ["c"]).agg(F.sum("share")).first()[0]
    assert math.isclose(total, 1.0)


def test_global_row_number_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "TransactionID long, t double")
    assert global_row_number(empty, "t", tiebreak=["TransactionID"]).count() == 0
    one = spark.createDataFrame([(7, 1.5)], "TransactionID long, t double")
    assert global_row_number(one, "t", tiebreak=["TransactionID"], name="rn").first().rn == 0


def test_global_row_number_spreads_a_hot_value(spark, monkeypatch):
    from riskframe.operators import ranks
    monkeypatch.setattr(ranks, "ROWS_PER_BUCKET", 50)
    # 40% of the rows share t = 5; the rest spread over a few values, one negative
    rows = [(i, 5 if i % 5 < 2 else (i * 31) % 17 - 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "TransactionID long, t long").repartition(7)
    got = {r.TransactionID: r.rn for r in global_row_number(df, "t", tiebreak=["TransactionID"], name="rn").collect()}
    expected = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
    sizes = [r["count"] for r in ranks._bucket_column(df, "t", 2000, ["TransactionID"])
             .groupBy("__bucket").count().collect()]
    assert max(sizes) < 300


def test_global_row_number_hot_value_within_groups(spark, monkeypatch):
    from riskframe.operators import ranks
    monkeypatch.setattr(ranks, "ROWS_PER_BUCKET", 40)
    rows = [(i, i % 2, 0.5 if i % 3 else i / 1000) for i in range(1200)]
    df = spark.createDataFrame(rows, "TransactionID long, g int, s double")
    got = {r.TransactionID: r.rn
           for r in global_row_number(df, "s", tiebreak=["TransactionID"], partition=["g"], name="rn").collect()}
    expected = {}
    for g in (0, 1):
        part = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        expected.update({r[0]: i for i, r in enumerate(part)})
    assert got == expected


def test_trees_on_assembled_rows_score_like_trees_on_columns(spark):
    rows = [(i, i % 7 / 3.0, "ab"[i % 2], float(i % 7 > 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, x double, s string, y double").coalesce(1)
    params = boosting.TreeParams(trees=3, min_instances=1, row_fraction=1.0)
    on_columns = boosting.fit(df, ["x", "s"], "y", 2.0, params)
    plain = boosting.score(on_columns, df)
    vectors = boosting.assembled(df, df, ["x", "s"], "y", ["k", "y"])
    model = boosting.fit(vectors, [boosting.ASSEMBLED], "y", 2.0, params)
    assert {r.k: r.score for r in boosting.score(model, vectors).collect()} == {r.k: r.score for r in plain.collect()}
    assert boosting.feature_names(model, vectors) == boosting.feature_names(on_columns, df)


def test_pruning_passes_read_files_not_cached_rows(spark, monkeypatch):
    names = [c for f in columns.FAMILIES.values() for c in f]
    df = spark.range(6).select(*[((F.col("id") * (i + 1)) % 5).cast("double").alias(c) for i, c in enumerate(names)])
    seen = []

    def counted(t):
        seen.append((t.is_cached, len(t.inputFiles()) > 0))
        return exact_distinct_counts(t)

    monkeypatch.setattr(columns, "exact_distinct_counts", counted)
    assert columns.pruning_table(df).count() == len(names)
    assert seen == [(False, True)]


def test_grid_and_folds_assemble_features_once(spark, monkeypatch):
    rows = [(i, i % 3 // 2 if i < 240 else None, i % 3 + i % 5 / 4.0, "ab"[i % 2]) for i in range(300)]
    t = spark.createDataFrame(rows, "TransactionID long, isFraud int, x double, s string")
    monkeypatch.setattr(models.feats, "tables_version", lambda *_: ("made-up rows",))
    monkeypatch.setattr(models.feats, "onehot_feature_table", lambda *_: t)
    monkeypatch.setattr(models.feats, "engineered_feature_table", lambda *_: t.drop("s"))
    made, assembled = [], boosting.assembled
    monkeypatch.setattr(boosting, "assembled", lambda *a: made.append(a) or assembled(*a))
    grid = models.grid_search_cv(spark, "", depths=(1, 2), weights=[1.0, 2.0], rounds=(1, 2)).collect()
    assert len(made) == 3  # one for each fold, not for each fit
    assert [(r.depth, r.pos_weight, r.rounds) for r in grid] == [(d, w, n) for d in (1, 2) for w in (1.0, 2.0) for n in (1, 2)]
    assert all(r.mean_auc > 0.9 for r in grid)
    table, fitted = models.fold_models(spark, "", k=2, params=boosting.TreeParams(trees=2))
    assert len(made) == 4
    assert models.out_of_fold_frame(table, fitted).count() == 240
    assert models.fold_bagging_frame(table, fitted).count() == 60
    assert {r.feature for r in models.importance_rows(spark, table, fitted).collect()} == {"x"}


def test_fold_fits_share_rows_held_in_memory(spark, monkeypatch):
    rows = [(i, i % 3 // 2 if i < 240 else None, i % 3 + i % 5 / 4.0) for i in range(300)]
    t = spark.createDataFrame(rows, "TransactionID long, isFraud int, x double")
    monkeypatch.setattr(models.feats, "tables_version", lambda *_: ("other made-up rows",))
    monkeypatch.setattr(models.feats, "engineered_feature_table", lambda *_: t)
    held, fit = [], models.fit_fold
    monkeypatch.setattr(models, "fit_fold", lambda df, *a: held.append((df.is_cached, df.count(), df)) or fit(df, *a))
    models.fold_models(spark, "", k=2, params=boosting.TreeParams(trees=2))
    assert [(cached, n) for cached, n, _ in held] == [(True, 240)] * 2
    assert not held[0][2].is_cached  # let go after the last fit


def test_pair_moments_hold_few_rows_at_a_time():
    rng = np.random.default_rng(0)
    columns = [pa.array(rng.normal(size=20_000)) for _ in range(50)]
    batch = pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(50)])
    fold = moments._fold_factory([list(range(50))], [0.0] * 50, False)
    tracemalloc.start()
    [out] = list(fold([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20  # the batch itself has 8 million bytes
    row = next(r for r in out.to_pylist() if (r["i"], r["j"]) == (3, 7))
    assert row["n"] == 20_000 and row["sab"] == pytest.approx(np.dot(columns[3], columns[7]))


def test_wide_join_gives_large_tables_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    df, other = spark.range(1000).withColumnRenamed("id", "k"), spark.range(0, 1000, 2).selectExpr("id AS k", "id * 3 AS v")
    out = joins.wide_join(df, other, "k")
    assert out.rdd.getNumPartitions() == 100
    assert {(r.k, r.v) for r in out.collect()} == {(k, None if k % 2 else 3 * k) for k in range(1000)}


def test_encoding_joins_carry_other_columns_packed(spark):
    df = spark.range(4).selectExpr("id", "IF(id < 3, 'a', NULL) AS t", *[f"id + {i} AS c{i}" for i in range(60)])
    for out in (groups.label_encode(df, ["t"]), groups.frequency_encode(df, ["t"])):
        assert out.columns[:62] == df.columns
        assert [r.c59 for r in out.orderBy("id").collect()] == [59, 60, 61, 62]
        assert "__packed0" in out._jdf.queryExecution().analyzed().toString()
