"""Classification metrics as aggregates: exact ROC AUC, log loss and error rate.

AUC needs, for each positive, the negatives scored below it.  Rows are first
counted per distinct score (ties collapse), then a bucketed running sum gives
the negatives below each score without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranks import bucketed_running_sum

EPS = 1e-15


def auc_by(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Per group: n, positives and exact AUC (ties count half; null without both classes)."""
    per_score = df.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"))
    run = bucketed_running_sum(per_score, "__s", "neg", partition=by)
    part = run.withColumn("__w", F.col("pos") * (F.col("before") + F.col("neg") / 2.0))
    out = part.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("__n"),
                                F.sum("__w").alias("__w"))
    return out.select(*by, (F.col("positives") + F.col("__n")).cast("bigint").alias("n"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.when((F.col("positives") > 0) & (F.col("__n") > 0),
                             F.col("__w") / (F.col("positives") * F.col("__n"))).cast("double").alias("auc"))


def log_loss_by(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Per group: rows used and mean binary cross-entropy with clipped probabilities."""
    p = F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def error_by(df: DataFrame, by: list[str], score: str, label: str, cut: float = 0.5) -> DataFrame:
    """Per group: rows used and the share whose class at the cut differs from the label."""
    wrong = ((F.col(score) > cut).cast("int") != F.col(label)).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(wrong).alias("error"))
