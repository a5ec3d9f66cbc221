"""Model jobs: train, evaluate, tune, fold, blend and persist boosted-tree fraud models.

Feature tables are materialised once (see ``features``); every fit is an
MLlib ``GBTClassifier`` over them.  Tree counts default to laptop sizes
(``TreeParams``); the full-size cluster presets live in ``boosting``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import boosting, metrics
from riskframe.operators.boosting import TreeParams
from riskframe.plans import features as feats
from riskframe.plans.scores import read_prediction_files, write_prediction_file
from riskframe.plans.splits import kfold_assign_frame
from riskframe.session import scratch_path, staged
from riskframe.sources.tables import KEY, LABEL, load_member_scores

_FITTED: dict = {}

#: Fold models vote together, so each learns from half the rows and few columns per split.
#: They are unweighted, where deeper trees with finer cuts do well.
FOLD_TREES = TreeParams(trees=40, depth=2, row_fraction=0.5, column_fraction="0.1", max_bins=32, min_instances=20)
#: Fits that are submitted at once; their Spark jobs share the cluster.
FITS_AT_ONCE = 4


def at_once(work, items) -> list:
    """Do the work for each item from a few threads, results in order."""
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        return list(pool.map(work, items))


def class_weight_of(df: DataFrame) -> float:
    """Negatives / positives among labelled rows."""
    row = df.filter(F.col(LABEL).isNotNull()).agg(
        F.sum((F.col(LABEL) == 0).cast("long")).alias("neg"), F.sum((F.col(LABEL) == 1).cast("long")).alias("pos")).first()
    return float(row["neg"]) / float(row["pos"]) if row["pos"] else 1.0


def auc_of(df: DataFrame, score: str = "score", label: str = LABEL) -> float | None:
    row = metrics.auc_by(df.withColumn("__g", F.lit(0)), ["__g"], score, label).first()
    return None if row is None else row["auc"]


def _fit_split(spark, folder, table: DataFrame, params: TreeParams, train_filter, key: str):
    memo = (feats.tables_version(spark, folder), key)
    if memo not in _FITTED:
        train = table.filter(train_filter)
        _FITTED[memo] = boosting.fit(train, feats.feature_columns(table), LABEL, class_weight_of(table), params)
    return _FITTED[memo]


def gbt_train_score(spark: SparkSession, folder: str, params: TreeParams | None = None) -> DataFrame:
    """Class-weighted trees fitted on the stratified 'train' split; every transaction scored."""
    params = params or TreeParams()
    t = feats.onehot_feature_table(spark, folder)
    model = _fit_split(spark, folder, t, params, F.col("split") == "train", f"onehot-train-{params}")
    return boosting.score(model, t).select(KEY, "split", "score")


def _staged_long(model: PipelineModel, df: DataFrame, split_col: str) -> DataFrame:
    staged = boosting.staged_probabilities(model, df.select(KEY, LABEL, split_col, *feats.feature_columns(df)))
    long = staged.select(split_col, F.col(LABEL).alias("label"),
                         F.posexplode("staged").alias("i", "p")).withColumn("iteration", (F.col("i") + 1).cast("int"))
    return long.cache()


def auc_by_round(model: PipelineModel, df: DataFrame) -> list[float | None]:
    """Validation AUC after each round, in round order (what early stopping watches)."""
    long = _staged_long(model, df.withColumn("__s", F.lit(0)), "__s")
    rows = metrics.auc_by(long, ["iteration"], "p", "label").collect()
    long.unpersist()
    by_round = {r["iteration"]: r["auc"] for r in rows}
    return [by_round.get(i) for i in range(1, len(boosting.trees_of(model).trees) + 1)]


def curve_rows(model: PipelineModel, df: DataFrame, split_col: str = "split") -> DataFrame:
    """(split, iteration, metric, value) for every round of a fitted model."""
    long = _staged_long(model, df, split_col)
    by = [split_col, "iteration"]
    auc = metrics.auc_by(long, by, "p", "label").select(*by, F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    ll = metrics.log_loss_by(long, by, "p", "label").select(*by, F.lit("logloss").alias("metric"),
                                                             F.col("loss").alias("value"))
    err = metrics.error_by(long, by, "p", "label").select(*by, F.lit("error").alias("metric"),
                                                           F.col("error").alias("value"))
    return auc.unionByName(ll).unionByName(err).withColumnRenamed(split_col, "split")


def learning_curve(spark: SparkSession, folder: str, params: TreeParams | None = None) -> DataFrame:
    """AUC, log loss and error after every round on training and validation rows."""
    params = params or TreeParams()
    t = feats.onehot_feature_table(spark, folder)
    model = _fit_split(spark, folder, t, params, F.col("split") == "train", f"onehot-train-{params}")
    return curve_rows(model, t.filter(F.col("split").isin("train", "valid")))


def stopping_round(aucs: list[float], patience: int) -> tuple[int, int, bool]:
    """(rounds_trained, best_iteration, stopped) for a sequence of validation AUCs."""
    best, best_i = -1.0, 0
    for r, a in enumerate(aucs, start=1):
        if a is not None and a > best:
            best, best_i = a, r
        if r - best_i >= patience:
            return r, best_i, True
    return len(aucs), best_i, False


def early_stopping(spark: SparkSession, folder: str, patience: int = 100, max_rounds: int = 1000,
                   params: TreeParams | None = None) -> DataFrame:
    """Boost until validation AUC has not improved for ``patience`` rounds, or up to ``max_rounds``.

    Trees are fitted as far as the rule could first fire.  While it has not, their
    number at least doubles, since each fit starts anew.  The same seed gives the
    same first trees, so rounds beyond the one that ends the training change nothing.
    """
    t = feats.onehot_feature_table(spark, folder)
    valid = t.filter(F.col("split") == "valid")
    goal = min(patience, max_rounds)
    while True:
        fitted = replace(params or TreeParams(), trees=goal)
        model = _fit_split(spark, folder, t, fitted, F.col("split") == "train", f"onehot-train-{fitted}")
        aucs = auc_by_round(model, valid)
        rounds, best_i, stopped = stopping_round(aucs, patience)
        if stopped or goal == max_rounds:
            break
        goal = min(max_rounds, max(best_i + patience, 2 * goal))
    best_auc = float(aucs[best_i - 1]) if best_i else None
    return spark.createDataFrame([(int(rounds), int(best_i), best_auc, bool(stopped))],
                                 "rounds_trained int, best_iteration int, best_auc double, stopped boolean")


def fold_feature_table(spark: SparkSession, folder: str, k: int) -> DataFrame:
    """The engineered features, assembled once for all fold models, with each labelled row's fold."""
    memo = (feats.tables_version(spark, folder), f"fold-features-{k}")
    if memo not in _FITTED:
        t = feats.engineered_feature_table(spark, folder)
        folds = kfold_assign_frame(t.filter(F.col(LABEL).isNotNull()).select(KEY), k)
        rows = t.join(staged(folds, "folds"), KEY, "left")
        _FITTED[memo] = boosting.assembled(t, rows, feats.feature_columns(t), LABEL, [KEY, LABEL, "fold"])
    return _FITTED[memo]


def fit_fold(t: DataFrame, fold: int, params: TreeParams) -> PipelineModel:
    """Fit on the other folds' rows; unweighted, unlike the holdout presets."""
    others = t.filter(F.col("fold").isNotNull() & (F.col("fold") != fold))
    return boosting.fit(others, feats.feature_columns(t), LABEL, None, params)


def fold_models(spark: SparkSession, folder: str, k: int = 10, params: TreeParams | None = None,
                early_stop: int | None = None):
    """Fit one model per fold on the other folds' rows; returns (table with folds, [(model, rounds)])."""
    params = params or FOLD_TREES
    memo = (feats.tables_version(spark, folder), f"folds-{k}-{params}-{early_stop}")
    if memo in _FITTED:
        return _FITTED[memo]
    t = fold_feature_table(spark, folder, k)
    # each fit reads its rows several times, and vectors are slow to read from files
    labelled = t.filter(F.col("fold").isNotNull()).persist()

    def fit_rounds(i: int):
        model = fit_fold(labelled, i, params)
        rounds = len(boosting.trees_of(model).trees)
        if early_stop is not None:
            aucs = auc_by_round(model, labelled.filter(F.col("fold") == i))
            # a held-out fold with one class has no AUC; it then keeps every round
            rounds = stopping_round(aucs, early_stop)[1] or rounds
        return model, rounds

    _FITTED[memo] = (t, at_once(fit_rounds, range(1, k + 1)))
    labelled.unpersist()
    return _FITTED[memo]


def _staged_score(model, df, rounds):
    if rounds >= len(boosting.trees_of(model).trees):
        return boosting.score(model, df)
    staged = boosting.staged_probabilities(model, df, rounds=[rounds])
    return staged.withColumn("score", F.col("staged")[0]).drop("staged")


def out_of_fold_frame(t: DataFrame, models) -> DataFrame:
    parts = []
    for i, (model, rounds) in enumerate(models, start=1):
        held = t.filter(F.col("fold") == i)
        parts.append(_staged_score(model, held, rounds).select(KEY, "fold", "score", LABEL))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_scores(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each labelled transaction scored by the fold model that did not train on it."""
    t, models = fold_models(spark, folder, k)
    oof = out_of_fold_frame(t, models).cache()
    per_fold = metrics.auc_by(oof, ["fold"], "score", LABEL)
    per_fold.write.parquet(scratch_path(spark, "oof_auc_per_fold"))
    return oof.select(KEY, "fold", "score")


def fold_bagging_frame(t: DataFrame, models) -> DataFrame:
    test = t.filter(F.col(LABEL).isNull())
    cols = []
    scored = test
    for i, (model, rounds) in enumerate(models, start=1):
        scored = _staged_score(model, scored, rounds).withColumnRenamed("score", f"__s{i}")
        cols.append(F.col(f"__s{i}"))
    total = sum(cols)
    return scored.select(KEY, (total / float(len(cols))).alias("isFraud"),
                         F.least(*cols).alias("min_score"), F.greatest(*cols).alias("max_score"))


def fold_bagging(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Mean, minimum and maximum of the fold models' scores on unlabelled transactions."""
    t, models = fold_models(spark, folder, k)
    return fold_bagging_frame(t, models)


def importance_rows(spark, t: DataFrame, models) -> DataFrame:
    parts = []
    for i, (model, _) in enumerate(models, start=1):
        names = boosting.feature_names(model, t)
        nodes = boosting.node_table(model, scratch_path(spark, f"fold{i}_trees"))
        splits = (nodes.filter(F.col("nodeData.leftChild") >= 0)
                  .select(F.col("nodeData.split.featureIndex").alias("idx"),
                          (F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("g"))
                  .groupBy("idx").agg(F.count(F.lit(1)).alias("splits"), F.sum("g").alias("g")))
        feat = spark.createDataFrame(list(enumerate(names)), "idx int, feature string")
        joined = feat.join(splits, "idx", "left").select(
            F.lit(i).alias("fold"), "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"),
            F.coalesce("g", F.lit(0.0)).alias("g"))
        total = joined.agg(F.sum("g")).first()[0] or 0.0
        parts.append(joined.select("fold", "feature", "splits",
                                   (F.col("g") / F.lit(total) if total else F.lit(0.0)).cast("double").alias("gain")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Split counts and normalised gain of every feature, per fold model."""
    t, models = fold_models(spark, folder, k)
    return importance_rows(spark, t, models)


def kfold_oof_submission(spark: SparkSession, folder: str, k: int = 10, patience: int = 15) -> DataFrame:
    """Ten-fold trees with early stopping: out-of-fold scores, fold-averaged test scores, a submission."""
    t, models = fold_models(spark, folder, k, early_stop=patience)
    oof = out_of_fold_frame(t, models).cache()
    base = scratch_path(spark, "kfold_submission")
    metrics.auc_by(oof, ["fold"], "score", LABEL).write.parquet(f"{base}/auc_per_fold")
    metrics.auc_by(oof.withColumn("fold", F.lit(0)), ["fold"], "score", LABEL).write.parquet(f"{base}/auc_pooled")
    importance_rows(spark, t, models).write.parquet(f"{base}/importance")
    bag = fold_bagging_frame(t, models)
    write_prediction_file(bag, f"{base}/submission")
    test = spark.read.option("header", True).schema(f"{KEY} long, isFraud double").csv(f"{base}/submission")
    return oof.select(KEY, F.lit("oof").alias("kind"), F.col("fold").cast("int"), "score").unionByName(
        test.select(KEY, F.lit("test").alias("kind"), F.lit(None).cast("int").alias("fold"),
                    F.col("isFraud").alias("score")))


def fold_auc_table(spark: SparkSession, folder: str, k: int = 10, patience: int = 15) -> DataFrame:
    """The ten-fold run's AUC as a table: one row per fold and one pooled row (``fold`` null).

    Each fold row carries its held-out rows, positives, exact AUC and the boosting rounds its
    model kept after early stopping; the pooled row scores all out-of-fold rows together, so
    runs with different features or presets can be compared by one query.
    """
    t, models = fold_models(spark, folder, k, early_stop=patience)
    oof = out_of_fold_frame(t, models).withColumn("fold", F.col("fold").cast("int"))
    per_fold = metrics.auc_by(oof, ["fold"], "score", LABEL)
    # the pooled row is grouped under fold 0 (a null key would not survive the rank join), then nulled
    pooled = (metrics.auc_by(oof.withColumn("fold", F.lit(0)), ["fold"], "score", LABEL)
              .withColumn("fold", F.lit(None).cast("int")))
    rounds = spark.createDataFrame([(i, r) for i, (_, r) in enumerate(models, start=1)], "fold int, rounds int")
    folds = per_fold.join(F.broadcast(rounds), "fold", "left")
    return folds.unionByName(pooled.withColumn("rounds", F.lit(None).cast("int"))).select(
        "fold", "n", "positives", "auc", "rounds")


#: The two holdout presets at laptop size: with and without column sampling.
LAPTOP_PRESETS = {"gbt_colsample": TreeParams(column_fraction="0.8"), "gbt_full": TreeParams()}


def onehot_gbt_submissions(spark: SparkSession, folder: str, presets: dict[str, TreeParams] | None = None) -> DataFrame:
    """The two presets (with and without column sampling) on the one-hot features, one file each.

    ``presets`` takes other settings by name, such as the full-size ones in ``boosting``.
    """
    t = feats.onehot_feature_table(spark, folder)
    weight = class_weight_of(t)
    cols = feats.feature_columns(t)
    base = scratch_path(spark, "onehot_submissions")

    def submission(item) -> DataFrame:
        name, params = item
        holdout = boosting.fit(t.filter(F.col("split") == "train"), cols, LABEL, weight, params)
        curve_rows(holdout, t.filter(F.col("split").isin("train", "valid"))).write.parquet(f"{base}/{name}_curve")
        full = boosting.fit(t.filter(F.col(LABEL).isNotNull()), cols, LABEL, weight, params)
        scored = boosting.score(full, t.filter(F.col("split") == "test")).select(KEY, F.col("score").alias("isFraud"))
        return write_prediction_file(scored, f"{base}/{name}")

    presets = presets or LAPTOP_PRESETS
    files = dict(zip(presets, at_once(submission, presets.items())))
    return read_prediction_files(spark, files).select(F.col("member").alias("model"), KEY, "isFraud")


def pseudo_label_refit(spark: SparkSession, folder: str, member: str = "gbt_full.csv", t_cut: float = 0.8,
                       params: TreeParams | None = None) -> DataFrame:
    """Label unlabelled rows by score > 0.8, append them, refit with the original weight, rescore."""
    params = params or TreeParams()
    t = feats.onehot_feature_table(spark, folder)
    weight = class_weight_of(t)
    s = load_member_scores(spark, folder).filter(F.col("member") == member).select(
        KEY, (F.col("isFraud") > t_cut).cast("int").alias("pseudo_label"))
    test = t.filter(F.col("split") == "test").drop(LABEL).join(s, KEY, "inner")
    appended = t.filter(F.col(LABEL).isNotNull()).unionByName(
        test.withColumn(LABEL, F.col("pseudo_label")).drop("pseudo_label"))
    appended = feats.materialize(spark, appended, "pseudo_labelled_training")
    model = boosting.fit(appended, feats.feature_columns(t), LABEL, weight, params)
    scored = boosting.score(model, test.drop("pseudo_label").join(s, KEY)).select(
        KEY, "pseudo_label", F.col("score").alias("isFraud"))
    path = scratch_path(spark, "pseudo_label_submission")
    write_prediction_file(scored, path)
    return scored


def fit_transaction_model(spark: SparkSession, folder: str, params: TreeParams | None = None):
    """Tune on the chronological holdout, refit on all labelled rows; returns (model, holdout AUC, table)."""
    t = feats.transaction_feature_table(spark, folder)
    weight = class_weight_of(t)
    cols = feats.feature_columns(t)
    candidates = [params] if params else [TreeParams(), TreeParams(depth=2, column_fraction="0.33")]

    def holdout_auc(p: TreeParams) -> float:
        m = boosting.fit(t.filter(F.col("split") == "train"), cols, LABEL, weight, p)
        return auc_of(boosting.score(m, t.filter(F.col("split") == "valid"))) or 0.0

    # of equal candidates the first wins
    best, auc = max(zip(candidates, at_once(holdout_auc, candidates)), key=lambda tried: tried[1])
    model = boosting.fit(t.filter(F.col(LABEL).isNotNull()), cols, LABEL, weight, best)
    return model, auc, t


def transaction_only_model(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions-only trees: holdout AUC reported, model saved, unlabelled rows scored and written."""
    model, auc, t = fit_transaction_model(spark, folder)
    base = scratch_path(spark, "transaction_only")
    model.write().save(f"{base}/model")
    spark.createDataFrame([(float(auc),)], "holdout_auc double").write.parquet(f"{base}/holdout_auc")
    scored = boosting.score(model, t.filter(F.col("split") == "test")).select(KEY, F.col("score").alias("isFraud"))
    write_prediction_file(scored, f"{base}/submission")
    dropped = [(c,) for c in feats.drop_list(spark, folder)]
    spark.createDataFrame(dropped, "column string").write.parquet(f"{base}/dropped_columns")
    _FITTED[(feats.tables_version(spark, folder), "transaction_model_path")] = base
    return spark.read.option("header", True).schema(f"{KEY} long, isFraud double").csv(f"{base}/submission")


def saved_transaction_model(spark: SparkSession, folder: str) -> str:
    """Folder of a saved transactions-only model and its dropped columns (fitted and saved when missing)."""
    key = (feats.tables_version(spark, folder), "transaction_model_path")
    if key not in _FITTED:
        transaction_only_model(spark, folder)
    return _FITTED[key]


def model_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, reload in a new session and score: both scores side by side."""
    model, _, t = fit_transaction_model(spark, folder, TreeParams(trees=5))
    path = scratch_path(spark, "persisted_model")
    model.write().save(path)
    test = t.filter(F.col("split") == "test")
    a = boosting.score(model, test).select(KEY, F.col("score").alias("score_fitted"))
    # a separate session loads the saved chain and scores the same rows
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    other_rows = other.read.parquet(*t.inputFiles()).filter(F.col("split") == "test")
    scored_path = scratch_path(spark, "persisted_model_scores")
    boosting.score(reloaded, other_rows).select(KEY, F.col("score").alias("score_reloaded")).write.parquet(scored_path)
    return a.join(spark.read.parquet(scored_path), KEY)


def hyperparameter_search(spark: SparkSession, folder: str, n_trials: int = 1, seed: int = 7,
                          tree_range: tuple[int, int] = (500, 1000), parallelism: int = 4) -> DataFrame:
    """Seeded random search over trees, even depth, rate and row fraction, scored by validation AUC.

    Draws come from one seeded generator, so the same seed gives the same
    trials.  Text columns are indexed and all features assembled once, for all
    trials.  Trials are independent fits, submitted from a few driver threads at
    once so that their Spark jobs share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    rng = np.random.default_rng(seed)
    draws = []
    for trial in range(1, n_trials + 1):
        trees = int(rng.integers(tree_range[0], tree_range[1] + 1))
        depth = int(rng.choice(np.arange(4, 17, 2)))
        rate = float(rng.uniform(0.01, 0.2))
        frac = float(1.0 - rng.uniform(0.0, 1.0))
        draws.append((trial, trees, depth, rate, frac if frac > 0 else 1.0))
    t = feats.onehot_feature_table(spark, folder)
    weight = class_weight_of(t)
    cols = feats.feature_columns(t)
    labelled = boosting.with_class_weight(t.filter(F.col(LABEL).isNotNull()), LABEL, weight)
    train = labelled.filter(F.col("split") == "train")
    prepare = boosting.build_pipeline(train, cols, LABEL, "__w", TreeParams())
    prepare = Pipeline(stages=prepare.getStages()[:-1]).fit(train)
    vectors = staged(prepare.transform(labelled).select("split", "__w", F.col(LABEL).cast("double").alias(LABEL), "features"),
                     "search_vectors")
    train, valid = (vectors.filter(F.col("split") == s) for s in ("train", "valid"))

    def run(draw):
        trial, trees, depth, rate, frac = draw
        params = TreeParams(trees=trees, depth=depth, rate=rate, row_fraction=frac)
        model = boosting.tree_classifier(LABEL, "__w", params).fit(train)
        auc = auc_of(model.transform(valid).select(LABEL, vector_to_array("probability")[1].alias("score")))
        return draw + (float(auc) if auc is not None else None,)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_trials))) as pool:
        rows = list(pool.map(run, draws))
    best = max(rows, key=lambda r: (r[5] if r[5] is not None else -1, -r[0]))[0]
    return spark.createDataFrame([r + (r[0] == best,) for r in rows],
                                 "trial int, trees int, depth int, rate double, row_fraction double, "
                                 "auc double, best boolean")


def grid_search_cv(spark: SparkSession, folder: str, depths=(2, 4), weights=None,
                   rounds=(5, 10)) -> DataFrame:
    """Mean and deviation of three-fold AUC over a depth x positive weight x rounds grid.

    One fit per (depth, weight, fold) with the largest round count; smaller
    round counts are read off the same trees by staged scoring.  Features are
    assembled once per fold, with the categories of its training rows.
    """
    t = feats.onehot_feature_table(spark, folder).filter(F.col(LABEL).isNotNull())
    cw = class_weight_of(t)
    weights = list(weights) if weights is not None else [1.0, cw]
    t = t.join(kfold_assign_frame(t.select(KEY), 3), KEY)
    cols = feats.feature_columns(t)
    rounds = sorted(rounds)
    aucs = {(d, w, r): [] for d in depths for w in weights for r in rounds}
    for f in (1, 2, 3):
        vectors = boosting.assembled(t.filter(F.col("fold") != f), t, cols, LABEL, [LABEL, "fold"])

        def fold_aucs(point, f=f, vectors=vectors):
            d, w = point
            m = boosting.fit(vectors.filter(F.col("fold") != f), [boosting.ASSEMBLED], LABEL, w,
                             TreeParams(trees=max(rounds), depth=d))
            scored = boosting.staged_probabilities(m, vectors.filter(F.col("fold") == f), rounds=rounds)
            long = scored.select(LABEL, F.posexplode("staged").alias("i", "p"))
            return [(d, w, rounds[r["i"]], r["auc"]) for r in metrics.auc_by(long, ["i"], "p", LABEL).collect()]

        for found in at_once(fold_aucs, [(d, w) for d in depths for w in weights]):
            for d, w, r, auc in found:
                aucs[d, w, r].append(auc)
    rows = []
    for (d, w, r), found in aucs.items():
        vals = np.array([v for v in found if v is not None])
        rows.append((int(d), float(w), int(r), float(vals.mean()), float(vals.std())))
    return spark.createDataFrame(rows, "depth int, pos_weight double, rounds int, mean_auc double, std_auc double")
