"""Derived-feature jobs over the stacked labelled and unlabelled transactions.

Calendar fields, fractions and crosses are projections.  Group ratios, modes,
frequencies and dictionaries are one aggregate per grouping key joined back.
Quantile edges, scalers and principal components fit small statistics (a few
numbers per column) and apply them as expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskframe.functions import rules
from riskframe.operators import encode, groups
from riskframe.operators.moments import column_summaries, covariance_matrix, pair_moments, top_components
from riskframe.plans.cleaning import DEVICE_BRAND_SQL
from riskframe.session import scratch_path, staged
from riskframe.sources.tables import (KEY, LABEL, load_both_transactions, load_combined, load_identity,
                                      load_transactions)


def calendar_columns(dt: str = "TransactionDT") -> dict:
    ts = rules.offset_timestamp(dt)
    return {
        "ts": ts,
        "ymd": F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string"), F.dayofmonth(ts).cast("string")),
        "ym": F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string")),
        "weekday": F.weekday(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp from the origin plus weekday, hour, day and unpadded date strings."""
    t = load_both_transactions(spark, folder, [KEY, "TransactionDT"])
    cols = calendar_columns()
    return t.select(KEY, *[v.alias(k) for k, v in cols.items()])


def amount_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional part of the amount and of the day."""
    t = load_both_transactions(spark, folder, [KEY, "TransactionAmt", "TransactionDT"])
    return t.select(KEY, rules.fractional_part("TransactionAmt").alias("amt_fraction"),
                    rules.fractional_part(F.col("TransactionDT") / 86400.0).alias("day_fraction"))


def amount_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """15 equal-frequency bins of the amount, exact interpolated right-closed edges."""
    t = load_both_transactions(spark, folder, [KEY, "TransactionAmt"]).cache()
    edges = encode.quantile_edges(t, "TransactionAmt", 15)
    return t.select(KEY, encode.bin_by_edges("TransactionAmt", edges).alias("amt_bin"))


def amount_quantile_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 inner amount-bin edges from a quantile sketch (rank error well under 0.1%)."""
    t = load_both_transactions(spark, folder, [KEY, "TransactionAmt"])
    probs = [k / 15 for k in range(1, 15)]
    q = t.agg(F.percentile_approx("TransactionAmt", probs, 10_000).alias("q"))
    return q.select(F.posexplode("q").alias("k0", "edge")).select(
        (F.col("k0") + 1).cast("int").alias("k"), F.col("edge").cast("double"))


CROSSES = [
    ("card1_card2", [("card1", "long"), ("card2", "double")]),
    ("card3_card4", [("card3", "double"), ("card4", "string")]),
    ("card5_card6", [("card5", "double"), ("card6", "string")]),
    ("addr1_addr2", [("addr1", "double"), ("addr2", "double")]),
    ("card1_card2_addr1_addr2", [("card1", "long"), ("card2", "double"), ("addr1", "double"), ("addr2", "double")]),
    ("P_emaildomain_addr1", [("P_emaildomain", "string"), ("addr1", "double")]),
    ("R_emaildomain_addr2", [("R_emaildomain", "string"), ("addr2", "double")]),
]


def cross_columns(df: DataFrame) -> dict:
    types = dict(df.dtypes)
    return {name: rules.cross([(c, types[c]) for c, _ in parts]) for name, parts in CROSSES}


def cross_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seven combined categories of card, address and mail columns."""
    cols = sorted({c for _, parts in CROSSES for c, _ in parts})
    t = load_both_transactions(spark, folder, [KEY, *cols])
    return t.select(KEY, *[v.alias(k) for k, v in cross_columns(t).items()])


def group_mean_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Amount divided by the mean amount of its card1 group."""
    t = load_both_transactions(spark, folder, [KEY, "card1", "TransactionAmt"])
    return groups.ratio_to_group(t, "TransactionAmt", "card1", "mean", "ratio").select(KEY, "card1", "ratio")


def group_std_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Amount divided by the sample deviation of amounts in its card1 group (not centred)."""
    t = load_both_transactions(spark, folder, [KEY, "card1", "TransactionAmt"])
    return groups.ratio_to_group(t, "TransactionAmt", "card1", "std", "ratio").select(KEY, "card1", "ratio")


RATIO_SPECS = ([(x, k, s, f"{x}_to_{s}_{k}") for x in ("TransactionAmt", "id_02", "D15")
                for k in ("card1", "card2", "card3", "card4") for s in ("mean", "std")]
               + [("D15", k, s, f"D15_to_{s}_{k}") for k in ("addr1", "addr2") for s in ("mean", "std")])


def card_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 group-ratio features over card and address groups."""
    cols = [KEY, "TransactionAmt", "D15", "card1", "card2", "card3", "card4", "addr1", "addr2", "id_02"]
    t = load_combined(spark, folder, cols)
    out = groups.ratios_to_groups(t, RATIO_SPECS)
    return out.select(KEY, *[name for _, _, _, name in RATIO_SPECS])


CARD_MODE_COLUMNS = ["card2", "card3", "card4", "card5", "card6"]


def group_mode_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = load_both_transactions(spark, folder, [KEY, "card1", *CARD_MODE_COLUMNS])
    return groups.group_mode(t, "card1", CARD_MODE_COLUMNS)


def group_mode(spark: SparkSession, folder: str) -> DataFrame:
    """card2-card6 overwritten by their card1 group's mode (null can win)."""
    return group_mode_frame(spark, folder).select(KEY, "card1", *CARD_MODE_COLUMNS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls left after the group modes filled with each column's global mode."""
    moded = group_mode_frame(spark, folder).cache()
    return groups.impute_mode(moded, CARD_MODE_COLUMNS).select(KEY, *CARD_MODE_COLUMNS)


FE_COLUMNS = ["P_emaildomain", "R_emaildomain", "card4", "card6"] + [f"M{i}" for i in range(1, 10)]


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null rows holding each row's value, for the categorical columns."""
    t = load_both_transactions(spark, folder, [KEY, *FE_COLUMNS])
    out = groups.frequency_encode(t, FE_COLUMNS)
    return out.select(KEY, *[f"{c}_FE" for c in FE_COLUMNS])


LE_COLUMNS = ["ProductCD", "P_emaildomain", "R_emaildomain", "card4", "card6"] + [f"M{i}" for i in range(1, 10)]


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes in code-point order of each text column's values (null as 'nan')."""
    t = load_both_transactions(spark, folder, [KEY, *LE_COLUMNS])
    return groups.label_encode(t, LE_COLUMNS).select(KEY, *LE_COLUMNS)


ONE_HOT_COLUMNS = ["ProductCD", "card4", "card6", "M4"]


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator positions of text columns, categories fitted on labelled rows only."""
    train = load_transactions(spark, folder, "train").select(KEY, *ONE_HOT_COLUMNS)
    model = encode.fit_one_hot(train, ONE_HOT_COLUMNS)
    model.write().save(scratch_path(spark, "one_hot_categories"))
    both = load_both_transactions(spark, folder, [KEY, *ONE_HOT_COLUMNS])
    return encode.one_hot_positions(both, model, ONE_HOT_COLUMNS, KEY)


C_COLUMNS = [f"C{i}" for i in range(1, 15)]
D_COLUMNS = [f"D{i}" for i in range(1, 16)]


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """C1-C14 scaled to [0, 1]."""
    t = load_transactions(spark, folder, "train").select(KEY, *C_COLUMNS)
    return encode.minmax_scale(t, C_COLUMNS)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """D1-D15 centred and divided by their population deviation."""
    t = load_transactions(spark, folder, "train").select(KEY, *D_COLUMNS)
    return encode.standard_scale(t, D_COLUMNS)


def _projection(columns: list[str], means: np.ndarray, scales: np.ndarray, comps: np.ndarray, k: int):
    exprs = []
    for j in range(k):
        total = None
        for i, c in enumerate(columns):
            w = float(comps[i, j]) / float(scales[i]) if scales[i] else 0.0
            term = (F.col(c) - F.lit(float(means[i]))) * F.lit(w)
            total = term if total is None else total + term
        exprs.append(total)
    return exprs


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """First two principal components of the standardised C1-C14 (complete rows)."""
    t = load_transactions(spark, folder, "train").select(KEY, *C_COLUMNS).dropna(subset=C_COLUMNS).cache()
    cov, mean = covariance_matrix(t, C_COLUMNS)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    sd = np.where(sd > 1e-12 * (np.abs(mean) + 1.0), sd, 0.0)
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    zcov = cov * np.outer(inv, inv)
    comps = top_components(zcov, 2)
    pcs = _projection(C_COLUMNS, mean, np.where(sd > 0, sd, 0.0), comps, 2)
    return t.select(KEY, pcs[0].alias("pc1"), pcs[1].alias("pc2"))


V_COLUMNS = [f"V{i}" for i in range(1, 340)]


def component_columns(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[dict]]:
    """Per null group of ``columns``: fill -1, min-max scale, two principal components.

    Returns one row per row of ``df`` (key, then ``<grp>_pc1`` and ``<grp>_pc2`` of
    each group) and the group list.  One pass finds null counts, ranges and means,
    a second every group's covariance, and a third projects all groups.
    """
    stats = column_summaries(df.select(*columns), columns)
    rows = df.count()
    by_count: dict[int, list[str]] = {}
    scaled_cols, ranges, means = {}, {}, {}
    for c in columns:
        s = stats[c]
        by_count.setdefault(s["nulls"], []).append(c)
        # the range of the filled column; NaN is above every number
        ends = [v for v in (s["lo"], s["hi"], -1.0 if s["nulls"] else None) if v is not None]
        lo, hi = (min(ends, key=_sql_order), max(ends, key=_sql_order)) if ends else (None, None)
        ranges[c] = None if hi is None or hi == lo else (lo, hi - lo)
        filled = F.coalesce(F.col(c), F.lit(-1.0))
        scaled_cols[c] = (filled - F.lit(lo)) / F.lit(hi - lo) if ranges[c] else F.lit(0.0)
        total = (s["mean"] or 0.0) * (rows - s["nulls"]) - s["nulls"]
        means[c] = (total / rows - lo) / (hi - lo) if ranges[c] else 0.0
    groups_ = [{"grp": cols[0], "null_count": n, "columns": cols} for n, cols in by_count.items()]
    groups_.sort(key=lambda g: columns.index(g["grp"]))
    scaled = df.select(*[v.alias(k) for k, v in scaled_cols.items()])
    moments = pair_moments(scaled, [g["columns"] for g in groups_], means=means).select(
        "g", "i", "j", "n", "sa", "sb", "sab", "shift_a").collect()
    sizes = [len(g["columns"]) for g in groups_]
    covs, centres = [np.zeros((p, p)) for p in sizes], [np.zeros(p) for p in sizes]
    for r in moments:
        g, i, j, n = r["g"], r["i"], r["j"], r["n"]
        if n:
            covs[g][i, j] = covs[g][j, i] = r["sab"] / n - (r["sa"] / n) * (r["sb"] / n)
            if i == j:
                centres[g][i] = r["shift_a"] + r["sa"] / n
    places = {c: k + 1 for k, c in enumerate(columns)}
    plans = [([(places[c], ranges[c]) for c in g["columns"]], centre, top_components(cov, min(2, len(centre))))
             for g, cov, centre in zip(groups_, covs, centres)]
    schema = StructType([df.schema[KEY], *[StructField(f"{g['grp']}_{pc}", DoubleType())
                                           for g in groups_ for pc in ("pc1", "pc2")]])

    def project(batches):
        for batch in batches:
            out = [batch.column(0)]
            for members, centre, comps in plans:
                totals = np.zeros((comps.shape[1], batch.num_rows))
                for (place, span), mean, weights in zip(members, centre, comps):
                    x = batch.column(place).fill_null(-1.0).to_numpy(zero_copy_only=False)
                    x = (x - span[0]) / span[1] if span else np.zeros(len(x))
                    totals += weights[:, None] * (x - mean)
                out += [pa.array(t) for t in totals] + [pa.nulls(batch.num_rows, pa.float64())] * (2 - len(totals))
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return df.select(KEY, *[F.col(c).cast("double") for c in columns]).mapInArrow(project, schema), groups_


def _sql_order(value: float) -> tuple[bool, float]:
    return (True, 0.0) if np.isnan(value) else (False, value)


def null_group_components(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[dict]]:
    """The components of ``component_columns`` as a long table (key, grp, null_count, pc1, pc2), and the group list."""
    wide, groups_ = component_columns(df, columns)
    entries = [F.struct(F.lit(g["grp"]).alias("grp"), F.lit(g["null_count"]).cast("bigint").alias("null_count"),
                        F.col(f"{g['grp']}_pc1").alias("pc1"), F.col(f"{g['grp']}_pc2").alias("pc2")) for g in groups_]
    return wide.select(KEY, F.explode(F.array(*entries)).alias("e")).select(KEY, "e.*"), groups_


def null_group_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal components per null group of V columns, over both transaction tables."""
    # written rather than cached: each pass then reads only its own columns
    t = staged(load_both_transactions(spark, folder, [KEY, *V_COLUMNS]), "component-columns")
    long, _ = null_group_components(t, V_COLUMNS)
    return long


NARROW_COLUMNS = [KEY, LABEL, "TransactionDT", "card1"]


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest strictly containing integer type per integer column; the narrowed table is written."""
    t = load_transactions(spark, folder, "train")
    plan = encode.narrow_plan(t, NARROW_COLUMNS).cache()
    narrowed = encode.apply_narrowing(t, plan.collect())
    narrowed.write.parquet(scratch_path(spark, "txn_train_narrow"))
    return plan


def card_amount_outliers(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The labelled transactions largest relative to their card1 group's mean amount, with device brand.

    The top-k is a ``limit`` after a global ``orderBy``, which Spark plans as a
    per-task top-k followed by a merge of k rows per task.
    """
    t = load_transactions(spark, folder, "train").select(KEY, "card1", "TransactionAmt")
    t = groups.ratios_to_groups(t, [("TransactionAmt", "card1", "mean", "amount_to_mean"),
                                    ("TransactionAmt", "card1", "std", "amount_to_std")])
    ident = load_identity(spark, folder, "train").select(KEY, rules.device_brand("DeviceInfo").alias("device_brand"))
    top_rows = t.orderBy(F.desc_nulls_last("amount_to_mean"), F.asc(KEY)).limit(top)
    joined = top_rows.join(ident, KEY, "left").withColumn(
        "device_brand", F.coalesce(F.col("device_brand"), F.lit("nullval")))
    w = Window.orderBy(F.desc_nulls_last("amount_to_mean"), F.asc(KEY))
    return joined.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "card1", "TransactionAmt",
                         "amount_to_mean", "amount_to_std", "device_brand")


def device_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Device text filled, lower-cased, cut at '/', relabelled, with rare values bucketed."""
    t = load_combined(spark, folder, [KEY, "DeviceInfo"])
    t = t.select(KEY, rules.device_text("DeviceInfo").alias("device")).cache()
    threshold = groups.rare_threshold(t.count())
    return groups.collapse_rare(t, "device", threshold)



# Reference SQL (DuckDB, tables as views under their names).
def _both_sql(cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"(SELECT DISTINCT {c} FROM txn_train UNION ALL SELECT DISTINCT {c} FROM txn_test)"


CALENDAR_FEATURES_SQL = f"""
WITH t AS (SELECT TransactionID, CAST(TIMESTAMP '2015-04-22 00:00:00' + TransactionDT * INTERVAL 1 SECOND AS TIMESTAMP)
           AS ts FROM {_both_sql(['TransactionID', 'TransactionDT'])})
SELECT TransactionID, ts,
  concat(year(ts), '-', month(ts), '-', day(ts)) AS ymd, concat(year(ts), '-', month(ts)) AS ym,
  CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day
FROM t
"""

AMOUNT_FRACTION_SQL = f"""
SELECT TransactionID, TransactionAmt - floor(TransactionAmt) AS amt_fraction,
  TransactionDT / 86400.0 - floor(TransactionDT / 86400.0) AS day_fraction
FROM {_both_sql(['TransactionID', 'TransactionAmt', 'TransactionDT'])}
"""

GROUP_MEAN_RATIO_SQL = f"""
WITH t AS {_both_sql(['TransactionID', 'card1', 'TransactionAmt'])},
     g AS (SELECT card1, AVG(TransactionAmt) AS m FROM t WHERE card1 IS NOT NULL GROUP BY card1)
SELECT TransactionID, card1, CASE WHEN m <> 0 THEN TransactionAmt / m END AS ratio FROM t LEFT JOIN g USING (card1)
"""

GROUP_STD_RATIO_SQL = f"""
WITH t AS {_both_sql(['TransactionID', 'card1', 'TransactionAmt'])},
     g AS (SELECT card1, STDDEV_SAMP(TransactionAmt) AS s, COUNT(TransactionAmt) AS n FROM t
           WHERE card1 IS NOT NULL GROUP BY card1)
SELECT TransactionID, card1, CASE WHEN n >= 2 AND s <> 0 THEN TransactionAmt / s END AS ratio
FROM t LEFT JOIN g USING (card1)
"""


def _text_sql(c: str, typ: str) -> str:
    return f"COALESCE(CAST({c} AS VARCHAR), 'nan')"


CROSS_FEATURES_SQL = ("SELECT TransactionID, "
                      + ", ".join("concat_ws('_', " + ", ".join(_text_sql(c, t) for c, t in parts) + f") AS {name}"
                                  for name, parts in CROSSES)
                      + " FROM " + _both_sql(['TransactionID'] + sorted({c for _, p in CROSSES for c, _ in p})))

LABEL_ENCODE_SQL = ("WITH t AS " + _both_sql(['TransactionID'] + LE_COLUMNS) + " SELECT TransactionID, "
                    + ", ".join(f"CAST(DENSE_RANK() OVER (ORDER BY COALESCE({c}, 'nan')) - 1 AS INTEGER) AS {c}"
                                for c in LE_COLUMNS) + " FROM t")

FREQUENCY_ENCODE_SQL = ("WITH t AS " + _both_sql(['TransactionID'] + FE_COLUMNS) + " SELECT TransactionID, "
                        + ", ".join(f"CASE WHEN {c} = '-1' THEN -1.0 WHEN {c} IS NOT NULL THEN "
                                    f"COUNT(*) OVER (PARTITION BY {c}) / COUNT({c}) OVER () END AS {c}_FE"
                                    for c in FE_COLUMNS) + " FROM t")

MINMAX_SCALE_SQL = ("WITH t AS (SELECT DISTINCT TransactionID, " + ", ".join(C_COLUMNS) + " FROM txn_train) "
                    "SELECT TransactionID, "
                    + ", ".join(f"CASE WHEN MAX({c}) OVER () = MIN({c}) OVER () THEN CASE WHEN {c} IS NOT NULL "
                                f"THEN 0.0 END ELSE ({c} - MIN({c}) OVER ()) / (MAX({c}) OVER () - MIN({c}) OVER ()) "
                                f"END AS {c}" for c in C_COLUMNS) + " FROM t")

STANDARD_SCALE_SQL = ("WITH t AS (SELECT DISTINCT TransactionID, " + ", ".join(D_COLUMNS) + " FROM txn_train) "
                      "SELECT TransactionID, "
                      + ", ".join(f"CASE WHEN STDDEV_POP({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
                                  f"ELSE ({c} - AVG({c}) OVER ()) / STDDEV_POP({c}) OVER () END AS {c}"
                                  for c in D_COLUMNS) + " FROM t")

NARROW_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(MIN({c}) AS BIGINT) AS min_value, CAST(MAX({c}) AS BIGINT) AS max_value, "
    f"CASE WHEN MIN({c}) > -128 AND MAX({c}) < 127 THEN 'tinyint' "
    f"WHEN MIN({c}) > -32768 AND MAX({c}) < 32767 THEN 'smallint' "
    f"WHEN MIN({c}) > -2147483648 AND MAX({c}) < 2147483647 THEN 'int' ELSE 'bigint' END AS new_type FROM txn_train"
    for c in NARROW_COLUMNS)

GROUP_MODE_SQL = ("WITH t AS " + _both_sql([KEY, "card1", *CARD_MODE_COLUMNS]) + ", "
                  + ", ".join(f"m_{c} AS (SELECT card1, {c} AS v FROM (SELECT card1, {c}, ROW_NUMBER() OVER "
                              f"(PARTITION BY card1 ORDER BY COUNT(*) DESC, {c} ASC NULLS LAST) AS r "
                              f"FROM t GROUP BY card1, {c}) WHERE r = 1)" for c in CARD_MODE_COLUMNS)
                  + " SELECT t.TransactionID, t.card1, "
                  + ", ".join(f"m_{c}.v AS {c}" for c in CARD_MODE_COLUMNS) + " FROM t "
                  + " ".join(f"LEFT JOIN m_{c} ON t.card1 IS NOT DISTINCT FROM m_{c}.card1" for c in CARD_MODE_COLUMNS))

CARD_AMOUNT_OUTLIERS_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, card1, TransactionAmt FROM txn_train),
     g AS (SELECT card1, AVG(TransactionAmt) AS m, STDDEV_SAMP(TransactionAmt) AS s, COUNT(TransactionAmt) AS n
           FROM t GROUP BY card1),
     r AS (SELECT TransactionID, card1, TransactionAmt, CASE WHEN m <> 0 THEN TransactionAmt / m END AS amount_to_mean,
             CASE WHEN n >= 2 AND s <> 0 THEN TransactionAmt / s END AS amount_to_std FROM t JOIN g USING (card1)),
     top AS (SELECT * FROM r ORDER BY amount_to_mean DESC NULLS LAST, TransactionID LIMIT 100)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount_to_mean DESC NULLS LAST, TransactionID) AS INTEGER) AS rank,
  top.TransactionID, card1, TransactionAmt, amount_to_mean, amount_to_std,
  COALESCE(b.brand, 'nullval') AS device_brand
FROM top LEFT JOIN (BRAND_SQL) b USING (TransactionID)
""".replace("BRAND_SQL", DEVICE_BRAND_SQL)
