"""Pairwise-complete second moments of many columns in one pass.

Correlation of every pair within a family (339 V columns give 57,291 pairs)
is too many expressions for one SQL aggregate.  Instead each task folds its
Arrow batches into small p x p matrices with NumPy (counts, sums, sums of
squares and cross products over rows where both columns are present) and
emits them as rows; a ``groupBy`` sums the partial matrices.  The data are
scanned once and the shuffle carries only (tasks x pairs) rows, a few megabytes
for each input split.  Values are shifted by the column means first, which keeps
the sums well conditioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Rows that a task holds as matrices at a time, whatever the size of its batches.
ROWS_AT_ONCE = 2000

MOMENT_SCHEMA = StructType([
    StructField("by", LongType()), StructField("g", IntegerType()),
    StructField("i", IntegerType()), StructField("j", IntegerType()),
    StructField("n", DoubleType()), StructField("sa", DoubleType()), StructField("sb", DoubleType()),
    StructField("saa", DoubleType()), StructField("sbb", DoubleType()), StructField("sab", DoubleType()),
])


def _fold_factory(groups: list[list[int]], shifts: list[float], has_by: bool):
    def fold(batches):
        acc: dict = {}
        for part in (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE)):
            cols = [np.asarray(part.column(k).to_numpy(zero_copy_only=False), dtype="float64")
                    for k in range(part.num_columns)]
            by = cols[0] if has_by else np.zeros(part.num_rows)
            data = cols[1:] if has_by else cols
            byvals = np.unique(by[~np.isnan(by)]) if has_by else np.array([0.0])
            for bv in byvals:
                sel = (by == bv)
                for g, members in enumerate(groups):
                    x = np.column_stack([data[m][sel] - shifts[m] for m in members])
                    mask = (~np.isnan(x)).astype("float64")
                    x = np.where(mask > 0, x, 0.0)
                    key = (int(bv), g)
                    sums = (mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x)
                    if key in acc:
                        for total, more in zip(acc[key], sums):
                            total += more
                    else:
                        acc[key] = sums
        for (bv, g), (n, s, ss, sab) in acc.items():
            iu, ju = np.triu_indices(n.shape[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(iu), bv, "int64")), pa.array(np.full(len(iu), g, "int32")),
                 pa.array(iu.astype("int32")), pa.array(ju.astype("int32")),
                 *[pa.array(values) for values in (n[iu, ju], s[iu, ju], s[ju, iu], ss[iu, ju], ss[ju, iu], sab[iu, ju])]],
                names=MOMENT_SCHEMA.names)
    return fold


def column_summaries(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Per numeric column its ``nulls``, ``mean``, ``lo`` and ``hi`` (None without values), from one pass over the rows.

    Statistics of hundreds of columns take long to compile as SQL aggregates, so
    each task folds its Arrow batches and sends one row for each column.
    """
    def fold(batches):
        p = len(columns)
        nulls, n, total = np.zeros(p, "int64"), np.zeros(p, "int64"), np.zeros(p)
        lo, hi = np.full(p, np.nan), np.full(p, -np.inf)
        for batch in batches:
            for k, column in enumerate(batch.columns):
                x = column.drop_null().to_numpy(zero_copy_only=False)
                nulls[k] += len(column) - len(x)
                if len(x):
                    n[k] += len(x)
                    total[k] += x.sum()
                    # as in SQL, NaN is above every number
                    lo[k], hi[k] = np.fmin(lo[k], np.fmin.reduce(x)), np.maximum(hi[k], x.max())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(p, dtype="int32")), pa.array(nulls), pa.array(n), pa.array(total),
             pa.array(lo, mask=n == 0), pa.array(hi, mask=n == 0)], names=["i", "nulls", "n", "total", "lo", "hi"])

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(
        fold, "i int, nulls long, n long, total double, lo double, hi double")
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("nulls", "n", "total")], F.min("lo").alias("lo"),
                                  F.max("hi").alias("hi")).collect()
    out = {c: {"nulls": 0, "mean": None, "lo": None, "hi": None} for c in columns}
    for r in rows:
        out[columns[r["i"]]] = {"nulls": r["nulls"], "mean": r["total"] / r["n"] if r["n"] else None,
                                "lo": r["lo"], "hi": r["hi"]}
    return out


def pair_moments(df: DataFrame, groups: list[list[str]], by: str | None = None,
                 means: dict[str, float | None] | None = None) -> DataFrame:
    """Summed pairwise moments: one row per (by, group, a, b) with a at or before b in the group.

    Columns: by (null when not grouped), g, a, b, n, sa, sb, saa, sbb, sab where
    the sums run over rows where both a and b are non-null, on values shifted
    by their column means (``shift_a``, ``shift_b`` are returned too).  Means that
    are known already save a pass over the rows.
    """
    columns = sorted({c for grp in groups for c in grp}, key=lambda c: [x for grp in groups for x in grp].index(c))
    pos = {c: k for k, c in enumerate(columns)}
    if means is None:
        means = {c: s["mean"] for c, s in column_summaries(df, columns).items()}
    shifts = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    idx_groups = [[pos[c] for c in grp] for grp in groups]
    sel = ([F.col(by).cast("double").alias("__by")] if by else []) + [F.col(c).cast("double") for c in columns]
    partial = df.select(*sel).mapInArrow(_fold_factory(idx_groups, shifts, by is not None), MOMENT_SCHEMA)
    summed = partial.groupBy("by", "g", "i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(g, i, c, shifts[pos[c]]) for g, grp in enumerate(groups) for i, c in enumerate(grp)],
        "g int, i int, col string, shift double")
    a = names.select("g", "i", F.col("col").alias("a"), F.col("shift").alias("shift_a"))
    b = names.select("g", F.col("i").alias("j"), F.col("col").alias("b"), F.col("shift").alias("shift_b"))
    out = summed.join(F.broadcast(a), ["g", "i"]).join(F.broadcast(b), ["g", "j"])
    if by is None:
        out = out.withColumn("by", F.lit(None).cast("long"))
    return out


# Relative size under which a variance is treated as zero (a constant column).
ZERO_VARIANCE = 1e-12


def pearson_from_moments(m: DataFrame) -> DataFrame:
    """Add r: the Pearson correlation from pair moments; null for n < 2 or a constant column."""
    n, sa, sb, saa, sbb, sab = (F.col(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab"))
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    cov = n * sab - sa * sb
    defined = (n >= 2) & (va > F.lit(ZERO_VARIANCE) * n * saa) & (vb > F.lit(ZERO_VARIANCE) * n * sbb)
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb))))
    return m.withColumn("r", r)


def covariance_matrix(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Population covariance matrix and means of complete (null-free) columns, as NumPy arrays."""
    rows = pair_moments(df, [columns]).select("i", "j", "n", "sa", "sb", "sab", "shift_a", "shift_b").collect()
    p = len(columns)
    cov = np.zeros((p, p))
    mean = np.zeros(p)
    for r in rows:
        n = r["n"]
        if n == 0:
            continue
        c = r["sab"] / n - (r["sa"] / n) * (r["sb"] / n)
        cov[r["i"], r["j"]] = cov[r["j"], r["i"]] = c
        if r["i"] == r["j"]:
            mean[r["i"]] = r["shift_a"] + r["sa"] / n
    return cov, mean


def top_components(cov: np.ndarray, k: int = 2) -> np.ndarray:
    """Top-k unit eigenvectors (columns), each signed so its largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        col = comps[:, j]
        top = int(np.argmax(np.abs(col) - 1e-12 * np.arange(len(col))))
        if col[top] < 0:
            comps[:, j] = -col
    return comps
