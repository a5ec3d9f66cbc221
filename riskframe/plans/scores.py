"""Prediction files: alignment, thresholds, metrics, blends and submission files.

Members are rows of one stacked table (member, TransactionID, score), so
aligning k files is one ``groupBy`` pivot on the key -- one shuffle, never a
chain of k-1 full outer joins -- and every blend is a projection of the
aligned row.  Metrics join labels once and aggregate per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.joins import lookup_join
from riskframe.operators.ranks import bucketed_running_sum, global_row_number
from riskframe.session import scratch_path
from riskframe.sources.tables import KEY, LABEL, load_member_scores, load_transactions, read_table

MEMBER_A = "gbt_colsample.csv"
MEMBER_B = "gbt_full.csv"
MEMBER_C = "kfold_leafwise.csv"
ALL_MEMBERS = ["gbt_colsample.csv", "gbt_full.csv", "kfold_leafwise.csv", "oof_kfold_leafwise.csv",
               "blend_round1.csv"]


def member_name(file_name: str) -> str:
    return file_name[:-4] if file_name.endswith(".csv") else file_name


def align(scores: DataFrame, members: list[str]) -> DataFrame:
    """One row per key with one score column per member (null where it has none)."""
    wide = scores.groupBy(KEY).pivot("member", members).agg(F.first("isFraud"))
    return wide.select(KEY, *[F.col(f"`{m}`").cast("double").alias(member_name(m)) for m in members])


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """All prediction files side by side on TransactionID (full outer alignment)."""
    wide = align(load_member_scores(spark, folder), ALL_MEMBERS)
    names = [member_name(m) for m in ALL_MEMBERS]
    n = sum(F.col(c).isNotNull().cast("int") for c in names)
    return wide.withColumn("n_members", n.cast("int"))


def _abc(spark, folder, members=(MEMBER_A, MEMBER_B, MEMBER_C)):
    return align(load_member_scores(spark, folder).filter(F.col("member").isin(list(members))), list(members))


def blend_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of three members per transaction."""
    w = _abc(spark, folder)
    a, b, c = (F.col(member_name(m)) for m in (MEMBER_A, MEMBER_B, MEMBER_C))
    return w.select(KEY, ((a + b + c) / 3.0).alias("isFraud"))


def power_blend(cols, power: float = 2.0):
    return sum(F.pow(c, F.lit(power)) for c in cols) / float(len(cols))


def blend_power(spark: SparkSession, folder: str, power: float = 2.0) -> DataFrame:
    """Mean of the members' squared scores, no root taken."""
    w = _abc(spark, folder)
    cols = [F.col(member_name(m)) for m in (MEMBER_A, MEMBER_B, MEMBER_C)]
    return w.select(KEY, power_blend(cols, power).alias("isFraud"))


def blend_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """The three pair means and the triple mean in one projection."""
    w = _abc(spark, folder)
    a, b, c = (F.col(member_name(m)) for m in (MEMBER_A, MEMBER_B, MEMBER_C))
    return w.select(KEY, ((a + b) / 2.0).alias("ab"), ((a + c) / 2.0).alias("ac"),
                    ((b + c) / 2.0).alias("bc"), ((a + b + c) / 3.0).alias("abc"))


def write_prediction_file(df: DataFrame, path: str) -> str:
    """Write (TransactionID, isFraud) as a headed CSV folder."""
    df.select(KEY, "isFraud").write.option("header", True).csv(path)
    return path


def read_prediction_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read headed prediction CSV files as stacked (member, TransactionID, isFraud) rows."""
    parts = []
    for member, path in paths.items():
        part = spark.read.option("header", True).schema(f"{KEY} long, isFraud double").csv(path)
        parts.append(part.withColumn("member", F.lit(member)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("member", KEY, "isFraud")


def final_blend_files(spark: SparkSession, folder: str) -> DataFrame:
    """Power blend of all three members and mean blend of the first and third, on the template ids."""
    template = read_table(spark, folder, "score_template").select(KEY)
    w = template.join(_abc(spark, folder), KEY, "left")
    a, b, c = (F.col(member_name(m)) for m in (MEMBER_A, MEMBER_B, MEMBER_C))
    power = w.select(F.lit("power").alias("blend"), KEY, power_blend([a, b, c]).alias("isFraud"))
    mean = w.select(F.lit("mean").alias("blend"), KEY, ((a + c) / 2.0).alias("isFraud"))
    base = scratch_path(spark, "final_blends")
    write_prediction_file(power, f"{base}/power_blend")
    write_prediction_file(mean, f"{base}/mean_blend")
    files = read_prediction_files(spark, {"power": f"{base}/power_blend", "mean": f"{base}/mean_blend"})
    return files.select(F.col("member").alias("blend"), KEY, "isFraud")


# The averaging cascade.  Each chain starts from three members (inputs 1, 2, 3)
# and defines blends as means of earlier results; a round is four blends.
# Chain 1 names results 4..31 (final: 31); chain 2 names results 4..15
# (final: 15), where results 4-7 are built on 1, 2, 3, results 8-11 on 7, 4, 5
# and results 12-15 on 10, 11, 7 (each round re-binds its three inputs).
CASCADE_CHAINS = {
    1: {"start": ("kfold_leafwise.csv", "gbt_full.csv", "blend_round1.csv"), "final": 31, "blends": [
        (4, (1, 2)), (5, (2, 3)), (6, (1, 3)), (7, (1, 2, 3)),
        (8, (4, 6)), (9, (7, 6)), (10, (4, 7)), (11, (4, 6, 7)),
        (12, (8, 6)), (13, (9, 6)), (14, (8, 9)), (15, (8, 6, 9)),
        (16, (12, 6)), (17, (13, 6)), (18, (12, 13)), (19, (12, 6, 13)),
        (20, (16, 6)), (21, (17, 6)), (22, (16, 17)), (23, (16, 6, 17)),
        (24, (20, 6)), (25, (21, 6)), (26, (21, 20)), (27, (21, 6, 20)),
        (28, (25, 26)), (29, (27, 26)), (30, (25, 27)), (31, (25, 26, 27))]},
    2: {"start": ("gbt_colsample.csv", "gbt_full.csv", "kfold_leafwise.csv"), "final": 15, "blends": [
        (4, (1, 2)), (5, (1, 3)), (6, (2, 3)), (7, (1, 2, 3)),
        (8, (7, 4)), (9, (7, 5)), (10, (4, 5)), (11, (7, 4, 5)),
        (12, (10, 11)), (13, (10, 7)), (14, (11, 7)), (15, (10, 11, 7))]},
}


def cascade_weights(blends: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[float, float, float]]:
    """Every cascade result as weights over the chain's three starting members."""
    w = {1: (1.0, 0.0, 0.0), 2: (0.0, 1.0, 0.0), 3: (0.0, 0.0, 1.0)}
    for name, inputs in blends:
        w[name] = tuple(sum(w[i][k] for i in inputs) / len(inputs) for k in range(3))
    return w


def blend_cascade_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated pair and triple averaging; every round's files and the final blends are written.

    Each blend of the cascade is a fixed weighted mean of the three starting
    members, so all rounds are projections of one aligned table.
    """
    scores = load_member_scores(spark, folder)
    base = scratch_path(spark, "blend_cascade")
    finals = []
    for chain_no, chain in CASCADE_CHAINS.items():
        members = list(chain["start"])
        w = align(scores.filter(F.col("member").isin(members)), members).cache()
        cols = [F.col(member_name(m)) for m in members]
        weights = cascade_weights(chain["blends"])
        paths = {}
        for name, _ in chain["blends"]:
            expr = sum(F.lit(wt) * c for wt, c in zip(weights[name], cols) if wt != 0)
            paths[name] = write_prediction_file(w.select(KEY, expr.alias("isFraud")),
                                                f"{base}/chain{chain_no}/blend_{name}")
        final = read_prediction_files(spark, {str(chain_no): paths[chain["final"]]})
        finals.append(final.select(F.col("member").cast("int").alias("chain"), KEY, "isFraud"))
    return finals[0].unionByName(finals[1])


def template_fill(spark: SparkSession, folder: str, member: str = "kfold_leafwise.csv",
                  number: int = 38) -> DataFrame:
    """One member's scores on the template's ids, matched by key, written as a numbered file."""
    template = read_table(spark, folder, "score_template").select(KEY)
    s = load_member_scores(spark, folder).filter(F.col("member") == member).select(KEY, "isFraud")
    filled = template.join(s, KEY, "left")
    path = write_prediction_file(filled, scratch_path(spark, f"submission_{number}"))
    return read_prediction_files(spark, {member: path}).select(KEY, "isFraud")


THRESHOLDS = [0.5, 0.8]


def score_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and threshold: distinct ids and those scored strictly above it."""
    s = load_member_scores(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum((F.col("isFraud") > t).cast("long")).alias(f"a{i}")
                                              for i, t in enumerate(THRESHOLDS)]
    per = s.groupBy("member").agg(*aggs)
    entries = [F.struct(F.lit(t).alias("threshold"), F.col(f"a{i}").alias("n_above")) for i, t in enumerate(THRESHOLDS)]
    out = per.select("member", "n", F.explode(F.array(*entries)).alias("e")).select("member", "e.threshold", "n", "e.n_above")
    return out.withColumn("share_above", F.col("n_above") / F.col("n"))


def threshold_labels(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    """Hard labels: 1 when the score is strictly above the threshold."""
    s = load_member_scores(spark, folder)
    return s.select("member", KEY, (F.col("isFraud") > t).cast("int").alias("label"))


def flagged_transactions(spark: SparkSession, folder: str, member: str = "gbt_full.csv",
                         t: float = 0.8) -> DataFrame:
    """Template transactions one member scores above the threshold, ranked by score ascending."""
    template = read_table(spark, folder, "score_template").select(KEY)
    s = (load_member_scores(spark, folder).filter((F.col("member") == member) & (F.col("isFraud") > t))
         .join(template, KEY, "left_semi").select(KEY, F.col("isFraud").alias("score")))
    ranked = global_row_number(s, "score", tiebreak=[KEY], name="r0")
    return ranked.select(KEY, "score", (F.col("r0") + 1).cast("int").alias("rnk"))


def labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = load_member_scores(spark, folder).select("member", KEY, F.col("isFraud").alias("score"))
    labels = load_transactions(spark, folder, "train").select(KEY, F.col(LABEL).alias("label"))
    return s.join(labels, KEY, "inner").select("member", "score", "label")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each member against the labels, ties counted half."""
    return metrics.auc_by(labelled_scores(spark, folder), ["member"], "score", "label")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of each member."""
    return metrics.log_loss_by(labelled_scores(spark, folder), ["member"], "score", "label")


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share misclassified at the 0.5 cut-off, per member."""
    return metrics.error_by(labelled_scores(spark, folder), ["member"], "score", "label")


DECILES = list(range(1, 10))


def member_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per prediction file, the shape of its scores, to spot rounded or truncated files before blending.

    Columns: ``n`` scored transactions, ``n_distinct`` distinct scores, ``tie_share`` (share of rows
    repeating a score another row holds: high for rounded files), ``top_share`` (share of the most
    common score: high for files clipped at 0 or 1), minimum, exact deciles ``p10`` .. ``p90`` (the
    value at 0-based rank floor(k(n-1)/10) of the sorted scores), maximum and mean.

    Scores are first counted per (member, score), so the deciles come from running counts over
    distinct scores (``bucketed_running_sum``, spread over many tasks) and no member's scores are
    ever gathered into one task.
    """
    s = load_member_scores(spark, folder).filter(F.col("isFraud").isNotNull())
    counts = s.groupBy("member", F.col("isFraud").cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("cnt")).persist()
    summary = counts.groupBy("member").agg(
        F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("n_distinct"), F.max("cnt").alias("top"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("cnt")) / F.sum("cnt")).alias("mean_score"))
    run = bucketed_running_sum(counts, "score", "cnt", partition=["member"])
    run = lookup_join(run, summary.select("member", "n"), "member", "inner")
    deciles = []
    for k in DECILES:
        pos = F.expr(f"({k} * (n - 1)) div 10")
        cover = (F.col("before") <= pos) & (pos < F.col("before") + F.col("cnt"))
        deciles.append(F.max(F.when(cover, F.col("score"))).alias(f"p{k * 10}"))
    picked = run.groupBy("member").agg(*deciles)
    out = summary.join(picked, "member")
    return out.select(
        "member", "n", "n_distinct", (1 - F.col("n_distinct") / F.col("n")).alias("tie_share"),
        (F.col("top") / F.col("n")).alias("top_share"), "min_score",
        *[f"p{k * 10}" for k in DECILES], "max_score", "mean_score")


# Reference SQL (DuckDB, tables as views under their names) for the prediction-file jobs.
_MEMBERS_SQL = "SELECT DISTINCT member, TransactionID, isFraud FROM member_scores"
_ABC_SQL = f"""
SELECT TransactionID,
  MAX(CASE WHEN member = '{MEMBER_A}' THEN isFraud END) AS a,
  MAX(CASE WHEN member = '{MEMBER_B}' THEN isFraud END) AS b,
  MAX(CASE WHEN member = '{MEMBER_C}' THEN isFraud END) AS c
FROM ({_MEMBERS_SQL}) WHERE member IN ('{MEMBER_A}', '{MEMBER_B}', '{MEMBER_C}') GROUP BY TransactionID
"""

ALIGN_PREDICTIONS_SQL = ("WITH w AS (SELECT TransactionID, "
                         + ", ".join(f"MAX(CASE WHEN member = '{m}' THEN isFraud END) AS {member_name(m)}"
                                     for m in ALL_MEMBERS)
                         + f" FROM ({_MEMBERS_SQL}) GROUP BY TransactionID) SELECT *, CAST("
                         + " + ".join(f"CASE WHEN {member_name(m)} IS NULL THEN 0 ELSE 1 END" for m in ALL_MEMBERS)
                         + " AS INTEGER) AS n_members FROM w")

BLEND_MEAN_SQL = f"SELECT TransactionID, (a + b + c) / 3 AS isFraud FROM ({_ABC_SQL})"
BLEND_POWER_SQL = f"SELECT TransactionID, (a * a + b * b + c * c) / 3 AS isFraud FROM ({_ABC_SQL})"
BLEND_COMBINATIONS_SQL = (f"SELECT TransactionID, (a + b) / 2 AS ab, (a + c) / 2 AS ac, (b + c) / 2 AS bc, "
                          f"(a + b + c) / 3 AS abc FROM ({_ABC_SQL})")

FINAL_BLEND_FILES_SQL = f"""
WITH w AS (SELECT t.TransactionID, s.a, s.b, s.c FROM score_template t LEFT JOIN ({_ABC_SQL}) s USING (TransactionID))
SELECT 'power' AS blend, TransactionID, (a * a + b * b + c * c) / 3 AS isFraud FROM w
UNION ALL
SELECT 'mean' AS blend, TransactionID, (a + c) / 2 AS isFraud FROM w
"""

TEMPLATE_FILL_SQL = f"""
SELECT t.TransactionID, s.isFraud FROM score_template t
LEFT JOIN (SELECT TransactionID, isFraud FROM ({_MEMBERS_SQL}) WHERE member = 'kfold_leafwise.csv') s
USING (TransactionID)
"""

SCORE_FILTER_SQL = f"""
SELECT member, t.threshold, COUNT(*) AS n, CAST(SUM(CASE WHEN isFraud > t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS n_above,
  SUM(CASE WHEN isFraud > t.threshold THEN 1 ELSE 0 END) / COUNT(*) AS share_above
FROM ({_MEMBERS_SQL}) s, (VALUES (0.5::DOUBLE), (0.8::DOUBLE)) t(threshold) GROUP BY member, t.threshold
"""

THRESHOLD_LABELS_SQL = f"SELECT member, TransactionID, CAST(isFraud > 0.8 AS INTEGER) AS label FROM ({_MEMBERS_SQL})"

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT TransactionID, isFraud AS score, CAST(ROW_NUMBER() OVER (ORDER BY isFraud, TransactionID) AS INTEGER) AS rnk
FROM ({_MEMBERS_SQL}) WHERE member = 'gbt_full.csv' AND isFraud > 0.8
  AND TransactionID IN (SELECT TransactionID FROM score_template)
"""

_LABELLED_SQL = f"""
SELECT s.member, s.isFraud AS score, l.isFraud AS label FROM ({_MEMBERS_SQL}) s
JOIN (SELECT DISTINCT TransactionID, isFraud FROM txn_train) l USING (TransactionID)
"""

ROC_AUC_SQL = f"""
WITH g AS (SELECT member, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM ({_LABELLED_SQL}) GROUP BY 1, 2),
     r AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY member ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT member, CAST(SUM(pos + neg) AS BIGINT) AS n, CAST(SUM(pos) AS BIGINT) AS positives,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
FROM r GROUP BY member
"""

LOG_LOSS_SQL = f"""
SELECT member, COUNT(*) AS n,
  AVG(-(label * ln(LEAST(GREATEST(score, 1e-15), 1 - 1e-15))
        + (1 - label) * ln(1 - LEAST(GREATEST(score, 1e-15), 1 - 1e-15)))) AS loss
FROM ({_LABELLED_SQL}) GROUP BY member
"""

ERROR_RATE_SQL = f"""
SELECT member, COUNT(*) AS n, AVG(CASE WHEN CAST(score > 0.5 AS INTEGER) <> label THEN 1.0 ELSE 0.0 END) AS error
FROM ({_LABELLED_SQL}) GROUP BY member
"""

MEMBER_SCORE_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT member, TransactionID, CAST(isFraud AS DOUBLE) AS score FROM member_scores
           WHERE isFraud IS NOT NULL),
r AS (SELECT member, score, ROW_NUMBER() OVER (PARTITION BY member ORDER BY score) - 1 AS rk,
             COUNT(*) OVER (PARTITION BY member) AS n FROM s),
c AS (SELECT member, MAX(cnt) AS top FROM (SELECT member, score, COUNT(*) AS cnt FROM s GROUP BY 1, 2) GROUP BY 1)
SELECT r.member, MAX(n) AS n, COUNT(DISTINCT score) AS n_distinct,
  1 - COUNT(DISTINCT score) / MAX(n) AS tie_share, MAX(c.top) / MAX(n) AS top_share, MIN(score) AS min_score,
""" + ",\n".join(f"  MAX(CASE WHEN rk = ({k} * (n - 1)) // 10 THEN score END) AS p{k * 10}" for k in DECILES) + """,
  MAX(score) AS max_score, AVG(score) AS mean_score
FROM r JOIN c USING (member) GROUP BY r.member
"""


def review_cutoffs(spark: SparkSession, folder: str, member: str = "oof_kfold_leafwise.csv") -> DataFrame:
    """For each score cut-off, the transactions to review and the fraud that they catch, by count and amount.

    Each transaction is counted once, at the highest cut-off that its score is
    above; totals over the 101 counts then give every row.  A transaction without
    a score is never flagged but belongs to the totals.
    """
    labelled = load_transactions(spark, folder, "train").select(KEY, LABEL, "TransactionAmt")
    scores = load_member_scores(spark, folder).where(F.col("member") == member).select(KEY, F.col("isFraud").alias("score"))
    passed = F.size(F.filter(F.array(*[F.lit(c / 100) for c in range(100)]), lambda cut: cut < F.col("score")))
    fraud, amount = F.col(LABEL) == 1, F.coalesce("TransactionAmt", F.lit(0.0))
    counts = (labelled.join(scores, KEY, "left").groupBy(F.when(F.col("score").isNull(), 0).otherwise(passed).alias("passed"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("f"), F.sum(amount).alias("a"),
                   F.sum(F.when(fraud, amount).otherwise(0.0)).alias("fa")))
    over = F.col("passed") > F.col("cutoff_pct")
    cutoffs = spark.range(100).select(F.col("id").cast("int").alias("cutoff_pct"), F.explode(F.sequence(F.lit(0), F.lit(100))).alias("passed"))

    def flagged(c: str, zero) -> Column:
        return F.coalesce(F.sum(F.when(over, F.col(c))), F.lit(zero))

    return cutoffs.join(counts, "passed", "left").groupBy("cutoff_pct").agg(
        flagged("n", 0).alias("flagged"), flagged("f", 0).alias("frauds"), F.sum("f").alias("all_frauds"),
        flagged("a", 0.0).alias("flagged_amount"), flagged("fa", 0.0).alias("fraud_amount"), F.sum("fa").alias("all_amount")).select(
        "cutoff_pct", "flagged", "frauds", F.try_divide("frauds", "flagged").alias("precision"),
        F.try_divide("frauds", "all_frauds").alias("recall"), "flagged_amount", "fraud_amount",
        F.try_divide("fraud_amount", "all_amount").alias("amount_recall"))


REVIEW_CUTOFFS_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud, coalesce(TransactionAmt, 0) AS amt FROM txn_train),
s AS (SELECT DISTINCT TransactionID, isFraud AS score FROM member_scores WHERE member = 'oof_kfold_leafwise.csv'),
x AS (SELECT t.*, score FROM t LEFT JOIN s USING (TransactionID)),
c AS (SELECT range AS c FROM range(100))
SELECT CAST(c AS INT) AS cutoff_pct, count(*) FILTER (score > c / 100) AS flagged,
  count(*) FILTER (score > c / 100 AND isFraud = 1) AS frauds,
  frauds / nullif(flagged, 0) AS precision, frauds / nullif(count(*) FILTER (isFraud = 1), 0) AS recall,
  coalesce(sum(amt) FILTER (score > c / 100), 0) AS flagged_amount,
  coalesce(sum(amt) FILTER (score > c / 100 AND isFraud = 1), 0) AS fraud_amount,
  fraud_amount / nullif(sum(amt) FILTER (isFraud = 1), 0) AS amount_recall
FROM c, x GROUP BY c
"""
