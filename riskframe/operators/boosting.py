"""Class-weighted boosted trees with ``pyspark.ml`` and per-round (staged) scoring.

Training is ``GBTClassifier`` inside a ``Pipeline`` (indexers, one-hot
encoder, assembler, trees), so the fitted chain saves and reloads as one
``PipelineModel``.  Per-round scores come from the fitted trees' nodes: all trees
are followed in one pass over the rows, the margin after r rounds is the weighted
sum of the first r predictions, and the probability is ``1 / (1 + exp(-2 * margin))``,
the link ``GBTClassificationModel`` uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import TRAINING_ROWS_PER_TASK, scratch_path, staged

NUMERIC_SENTINEL = -999.0
TEXT_SENTINEL = "nullval"
#: Column of assembled features; a table that already has it is trained on as it is.
ASSEMBLED = "features"


@dataclass
class TreeParams:
    """Boosting settings; the defaults suit a laptop, the presets below suit a cluster.

    A small table holds few frauds, and class weights make each of them count
    about twenty times.  One split per tree at a few coarse cuts then tells
    unseen transactions apart better than deeper trees do.
    """
    trees: int = 60
    depth: int = 1
    rate: float = 0.1
    row_fraction: float = 0.8
    column_fraction: str = "all"
    max_bins: int = 5
    min_instances: int = 50
    seed: int = 42
    extra: dict = field(default_factory=dict)


# Full-size cluster presets (thousands of deep trees), expressed in MLlib terms.
PRESET_COLSAMPLE = TreeParams(trees=3000, depth=16, rate=0.01, row_fraction=0.8, column_fraction="0.8", max_bins=256,
                              min_instances=1)
PRESET_FULL = replace(PRESET_COLSAMPLE, column_fraction="all")


def fill_sentinels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text features get 'nullval', numeric ones -999 (trees cannot take nulls)."""
    types = dict(df.dtypes)
    text = [c for c in columns if types[c] == "string"]
    nums = [c for c in columns if types[c] != "string"]
    out = df.fillna(TEXT_SENTINEL, subset=text) if text else df
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(NUMERIC_SENTINEL)) for c in nums}) if nums else out


def build_pipeline(df: DataFrame, features: list[str], label: str, weight: str | None,
                   params: TreeParams) -> Pipeline:
    """Indexers and one-hot encoder for text features, assembler, then the trees."""
    if features == [ASSEMBLED]:
        return Pipeline(stages=[tree_classifier(label, weight, params)])
    types = dict(df.dtypes)
    text = [c for c in features if types[c] == "string"]
    nums = [c for c in features if types[c] != "string"]
    stages = []
    assembled = list(nums)
    if text:
        stages.append(StringIndexer(inputCols=text, outputCols=[f"{c}__idx" for c in text],
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in text], outputCols=[f"{c}__oh" for c in text],
                                    dropLast=True, handleInvalid="keep"))
        assembled = [f"{c}__oh" for c in text] + nums
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep"))
    stages.append(tree_classifier(label, weight, params))
    return Pipeline(stages=stages)


def assembled(train: DataFrame, df: DataFrame, features: list[str], label: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``df`` and its assembled features, text categories taken from ``train``.

    Written once, these rows serve many fits, which else assemble all columns each time.
    """
    stages = build_pipeline(train, features, label, None, TreeParams()).getStages()[:-1]
    return staged(Pipeline(stages=stages).fit(train).transform(df).select(*keep, ASSEMBLED), "assembled-features",
                  TRAINING_ROWS_PER_TASK)


def tree_classifier(label: str, weight: str | None, params: TreeParams) -> GBTClassifier:
    """Untrained boosted trees over the assembled features."""
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=params.trees, maxDepth=params.depth,
                        stepSize=params.rate, subsamplingRate=params.row_fraction,
                        featureSubsetStrategy=params.column_fraction, maxBins=params.max_bins,
                        minInstancesPerNode=params.min_instances, seed=params.seed, **params.extra)
    return gbt.setWeightCol(weight) if weight else gbt


def with_class_weight(df: DataFrame, label: str, pos_weight: float, name: str = "__w") -> DataFrame:
    return df.withColumn(name, F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def fit(df: DataFrame, features: list[str], label: str, pos_weight: float | None,
        params: TreeParams) -> PipelineModel:
    """Fit the pipeline on labelled rows, positives weighted by ``pos_weight``."""
    train = df.withColumn(label, F.col(label).cast("double"))
    weight = None
    if pos_weight is not None:
        train = with_class_weight(train, label, pos_weight)
        weight = "__w"
    return build_pipeline(train, features, label, weight, params).fit(train)


def score(model: PipelineModel, df: DataFrame, name: str = "score") -> DataFrame:
    """Add the positive-class probability."""
    out = model.transform(df)
    keep = [c for c in df.columns]
    return out.select(*keep, vector_to_array("probability")[1].alias(name))


def trees_of(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def staged_probabilities(model: PipelineModel, df: DataFrame, rounds: list[int] | None = None,
                         name: str = "staged") -> DataFrame:
    """Add an array of probabilities after each of the given rounds (default: every round)."""
    gbt = trees_of(model)
    rounds = rounds or list(range(1, len(gbt.trees) + 1))
    nodes = node_table(model, scratch_path(df.sparkSession, "staged-trees")).where(F.col("treeID") < max(rounds)).select(
        "treeID", "nodeData.*").orderBy("treeID", "id").collect()
    firsts = np.flatnonzero([r["id"] == 0 for r in nodes])
    start = np.repeat(firsts, np.diff(np.r_[firsts, len(nodes)]))
    inner = np.array([r["leftChild"] >= 0 for r in nodes])
    children = np.where(inner[:, None], start[:, None] + [(r["rightChild"], r["leftChild"]) for r in nodes],
                        np.arange(len(nodes))[:, None])
    used = sorted({r["split"]["featureIndex"] for r in nodes if r["leftChild"] >= 0}) or [0]
    feature = np.array([used.index(r["split"]["featureIndex"]) if r["leftChild"] >= 0 else 0 for r in nodes])
    limits = [r["split"]["leftCategoriesOrThreshold"] if r["leftChild"] >= 0 else [0.0] for r in nodes]
    category = np.array([r["leftChild"] >= 0 and r["split"]["numCategories"] >= 0 for r in nodes])
    threshold = np.array([0.0 if of_category else limit[0] for of_category, limit in zip(category, limits)])
    goes_left = {int(k): limits[k] for k in np.flatnonzero(category)}
    value = np.array([r["prediction"] for r in nodes]) * np.repeat(gbt.treeWeights[:len(firsts)], np.diff(np.r_[firsts, len(nodes)]))
    wanted = np.array(sorted(set(rounds))) - 1

    def probabilities(features: pd.Series) -> pd.Series:
        x = np.stack(features) if len(features) else np.zeros((0, len(used)))
        rows, margins = np.arange(len(x)), np.empty((len(x), len(firsts)))
        for tree, root in enumerate(firsts):
            at = np.full(len(x), root)
            while inner[at].any():
                values = x[rows, feature[at]]
                left = values <= threshold[at]
                for node in np.unique(at[category[at]]):
                    here = at == node
                    left[here] = np.isin(values[here], goes_left[int(node)])
                at = children[at, left.astype(int)]
            margins[:, tree] = value[at]
        return pd.Series(list(1.0 / (1.0 + np.exp(-2.0 * np.cumsum(margins, axis=1)[:, wanted]))), dtype=object)

    prep = PipelineModel(stages=model.stages[:-1]).transform(df)
    # only the features that the trees look at are handed over
    sliced = VectorSlicer(inputCol=ASSEMBLED, outputCol="__used", indices=used).transform(prep)
    staged_column = F.pandas_udf(probabilities, "array<double>")(vector_to_array("__used"))
    return sliced.select(*df.columns, staged_column.alias(name))


def node_table(model: PipelineModel, path: str) -> DataFrame:
    """The fitted trees' nodes as a table (saved with the model's writer, read back as Parquet)."""
    trees_of(model).write().save(path)
    # threads that fit models side by side have no active session of their own
    return SparkSession.builder.getOrCreate().read.parquet(f"{path}/data")


def feature_names(model: PipelineModel, df: DataFrame) -> list[str]:
    """Names of the assembled features, from the assembler's output metadata."""
    prep = PipelineModel(stages=model.stages[:-1]).transform(df.limit(0))
    meta = prep.schema["features"].metadata.get("ml_attr", {})
    attrs = []
    for kind in ("numeric", "binary", "nominal"):
        attrs += meta.get("attrs", {}).get(kind, [])
    names = [None] * meta.get("num_attrs", len(attrs))
    for a in attrs:
        names[a["idx"]] = a["name"]
    return [n if n is not None else f"f{i}" for i, n in enumerate(names)]
