"""Model invariants at scale 0.01: held-out AUC floors, staged scores, folds, persistence, streaming."""

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import boosting
from riskframe.operators.boosting import TreeParams
from riskframe.plans import features as feats
from riskframe.plans import models
from riskframe.sources.tables import KEY, LABEL


@pytest.fixture(scope="module")
def onehot(spark, sf01):
    return feats.onehot_feature_table(spark, sf01)


def test_gbt_scores_every_row_and_beats_chance(spark, sf01, onehot):
    out = models.gbt_train_score(spark, sf01)
    assert out.count() == onehot.count()
    assert out.filter(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    valid = out.filter("split = 'valid'").join(onehot.select(KEY, LABEL), KEY)
    assert models.auc_of(valid) >= 0.7


def test_staged_last_round_equals_model(spark, onehot):
    train = onehot.filter("split = 'train'")
    model = boosting.fit(train, feats.feature_columns(onehot), LABEL, 10.0, boosting.TreeParams(trees=6, depth=3))
    rows = onehot.filter("split = 'valid'").limit(200)
    full = {r[KEY]: r.score for r in boosting.score(model, rows).collect()}
    staged = {r[KEY]: r.staged for r in boosting.staged_probabilities(model, rows).collect()}
    for k, s in full.items():
        assert len(staged[k]) == 6
        assert math.isclose(staged[k][-1], s, rel_tol=1e-9, abs_tol=1e-12)


def test_learning_curve_shape(spark, sf01):
    curve = models.learning_curve(spark, sf01)
    rows = curve.collect()
    assert len(rows) == 6 * boosting.TreeParams().trees
    assert all(0 <= r.value <= 1 for r in rows if r.metric in ("auc", "error"))


def test_out_of_fold_each_row_once(spark, sf01):
    t, fitted = models.fold_models(spark, sf01, k=3)
    oof = models.out_of_fold_frame(t, fitted)
    labelled = t.filter(F.col(LABEL).isNotNull()).count()
    assert oof.count() == labelled == oof.select(KEY).distinct().count()
    assert models.auc_of(oof) >= 0.7
    bag = models.fold_bagging_frame(t, fitted).collect()
    assert all(r.min_score <= r.isFraud <= r.max_score for r in bag)
    imp = models.importance_rows(spark, t, fitted)
    sums = {r.fold: r.g for r in imp.groupBy("fold").agg(F.sum("gain").alias("g")).collect()}
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_transaction_model_holdout_auc(spark, sf01):
    _, auc, _ = models.fit_transaction_model(spark, sf01)
    assert auc >= 0.7


def test_candidates_are_fitted_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)
    table = spark.createDataFrame([("train", 1)], f"split string, {LABEL} int")
    monkeypatch.setattr(models.feats, "transaction_feature_table", lambda *_: table)
    fitted = []

    def fit(df, cols, label, weight, params):
        fitted.append(params)
        if len(fitted) <= 2:
            both.wait()  # until the other candidate is being fitted too
        return params

    monkeypatch.setattr(models.boosting, "fit", fit)
    monkeypatch.setattr(models.boosting, "score", lambda params, df: params)
    monkeypatch.setattr(models, "auc_of", lambda params: params.depth / 10)
    model, auc, _ = models.fit_transaction_model(spark, "")
    assert (model.depth, auc) == (2, 0.2)


def test_persisted_model_scores_identically(spark, sf01):
    out = models.model_persist(spark, sf01).collect()
    assert out and all(r.score_fitted == r.score_reloaded for r in out)


def test_search_draws_from_its_space_and_repeats(spark, data_dir):
    runs = [models.hyperparameter_search(spark, f"{data_dir}/sf0.001", n_trials=2, seed=3, tree_range=(2, 4)).collect()
            for _ in range(2)]
    assert [r[:5] for r in runs[0]] == [r[:5] for r in runs[1]]
    for r in runs[0]:
        assert 2 <= r.trees <= 4 and r.depth in range(4, 17, 2) and 0.01 <= r.rate <= 0.2 and 0 < r.row_fraction <= 1
    assert [r.best for r in runs[0]].count(True) == 1
    assert next(r for r in runs[0] if r.best).auc == max(r.auc for r in runs[0])


def test_training_ends_when_auc_stalls(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    row = models.early_stopping(spark, folder, patience=2, max_rounds=30).first()
    assert row.stopped and row.rounds_trained == row.best_iteration + 2 < 30
    longer = models.early_stopping(spark, folder, patience=40, max_rounds=row.rounds_trained).first()
    assert not longer.stopped and (longer.best_iteration, longer.best_auc) == (row.best_iteration, row.best_auc)


def test_usual_training_can_end_by_the_rule(spark, monkeypatch):
    table = spark.createDataFrame([("valid",)], "split string")
    monkeypatch.setattr(models.feats, "onehot_feature_table", lambda *_: table)
    monkeypatch.setattr(models, "_fit_split", lambda spark, folder, t, params, *_: params.trees)
    monkeypatch.setattr(models, "auc_by_round", lambda trees, _: [min(k, 60) / 100 for k in range(1, trees + 1)])
    row = models.early_stopping(spark, "").first()
    assert row.stopped and (row.rounds_trained, row.best_iteration) == (160, 60)


def _pairwise_auc(scores, labels):
    s = np.asarray(scores, dtype=float)
    y = np.asarray(labels)
    pos, neg = s[y == 1], s[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg)))


def test_fold_auc_table_matches_pairwise_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    table = {r.fold: r for r in models.fold_auc_table(spark, folder, k=3, patience=2).collect()}
    assert set(table) == {1, 2, 3, None}
    t, fitted = models.fold_models(spark, folder, 3, early_stop=2)
    oof = models.out_of_fold_frame(t, fitted).select("fold", "score", LABEL).collect()
    for fold in (1, 2, 3):
        rows = [r for r in oof if r.fold == fold]
        got = table[fold]
        assert got.n == len(rows) and got.positives == sum(r[LABEL] for r in rows)
        want = _pairwise_auc([r.score for r in rows], [r[LABEL] for r in rows])
        assert (got.auc is None and want is None) or math.isclose(got.auc, want, rel_tol=1e-9)
        assert 1 <= got.rounds <= len(boosting.trees_of(fitted[fold - 1][0]).trees)
    pooled = table[None]
    assert pooled.n == len(oof) == sum(table[f].n for f in (1, 2, 3))
    assert math.isclose(pooled.auc, _pairwise_auc([r.score for r in oof], [r[LABEL] for r in oof]), rel_tol=1e-9)
    assert pooled.rounds is None


def test_training_that_never_stalls_is_refitted_few_times(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(models.feats, "onehot_feature_table", lambda *_: spark.createDataFrame([("valid",)], "split string"))
    monkeypatch.setattr(models, "_fit_split", lambda spark, folder, t, params, *_: fitted.append(params.trees) or params.trees)
    monkeypatch.setattr(models, "auc_by_round", lambda trees, _: [k / 1000 for k in range(1, trees + 1)])
    row = models.early_stopping(spark, "").first()
    assert (row.rounds_trained, row.best_iteration, row.stopped) == (1000, 1000, False)
    assert sum(fitted) <= 2500


def test_scores_by_round_need_no_step_per_tree(spark):
    rows = [(float(i % 17), "abc"[i % 3], int(i % 17 > 9 or i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b string, y int")
    steps = []
    for trees in (4, 12):
        model = boosting.fit(df, ["a", "b"], "y", None, TreeParams(trees=trees, depth=2, min_instances=1))
        out = boosting.staged_probabilities(model, boosting.score(model, df))
        assert all(len(r.staged) == trees and r.staged[-1] == pytest.approx(r.score) for r in out.collect())
        steps.append(out._jdf.queryExecution().analyzed().toString().count("Project"))
    assert steps[0] == steps[1]
