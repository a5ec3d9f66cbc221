"""Per-group features: ratios to group moments, group modes and frequencies.

Group statistics are computed with ``groupBy`` (map-side partial aggregation,
so a hot key costs one partial row per task, not one task for its rows) and
joined back to the facts with ``lookup_join``.  No window is partitioned by a
fact key, so a key holding a third of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.operators.wide import pack
from riskframe.session import staged


def ratio_to_group(df: DataFrame, value: str, key: str, stat: str = "mean",
                   name: str | None = None) -> DataFrame:
    """Add ``value`` divided by the mean (or sample deviation) of its ``key`` group.

    Null key, null value, a zero divisor or (for the deviation) fewer than two
    values give null.
    """
    return ratios_to_groups(df, [(value, key, stat, name or f"{value}_to_{stat}_{key}")])


def ratios_to_groups(df: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Add many group ratios; ``specs`` holds (value, key, 'mean' | 'std', output name).

    One aggregate per distinct key computes every moment needed for it, and
    one join per key brings them back.
    """
    by_key: dict[str, list[tuple[str, str, str]]] = {}
    for value, key, stat, name in specs:
        by_key.setdefault(key, []).append((value, stat, name))
    out = df
    for i, (key, items) in enumerate(by_key.items()):
        values = sorted({v for v, _, _ in items})
        aggs = []
        for j, v in enumerate(values):
            aggs += [F.avg(v).alias(f"__m{i}_{j}"), F.stddev_samp(v).alias(f"__s{i}_{j}"),
                     F.count(v).alias(f"__n{i}_{j}")]
        stats = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
        out = lookup_join(out, stats, key, "left")
        cols = {}
        for v, stat, name in items:
            j = values.index(v)
            if stat == "mean":
                cols[name] = F.try_divide(F.col(v), F.col(f"__m{i}_{j}"))
            else:
                cols[name] = F.when(F.col(f"__n{i}_{j}") >= 2,
                                    F.try_divide(F.col(v), F.col(f"__s{i}_{j}")))
            cols[name] = F.when(F.col(key).isNotNull(), cols[name]).cast("double")
        out = out.withColumns(cols).drop(*[f"__{p}{i}_{j}" for p in "msn" for j in range(len(values))])
    return out


def _mode_struct(c: str):
    """Ordering struct whose minimum is the mode: most rows, then non-null, then smallest."""
    return F.struct((-F.col("__cnt")).alias("neg"), F.col(c).isNull().alias("isnull"), F.col(c).alias("v"))


def group_mode(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite each column with its ``key`` group's most common value (null counts as a value).

    Ties go to the smallest value, null last.  Per column: one count by
    (key, value) and one aggregate by key picking the minimum of an ordering
    struct; both are small after partial aggregation.
    """
    out = df
    for c in columns:
        counts = df.groupBy(key, c).agg(F.count(F.lit(1)).alias("__cnt"))
        modes = counts.groupBy(key).agg(F.min(_mode_struct(c)).alias("__best")).select(
            F.col(key).alias("__mode_key"), F.col("__best.v").alias(f"__mode_{c}"))
        # a null key forms a group of its own, so the join is null-safe
        out = lookup_join(out, modes, F.col(key).eqNullSafe(F.col("__mode_key")), "left")
        out = out.withColumn(c, F.col(f"__mode_{c}")).drop(f"__mode_{c}", "__mode_key")
    return out


def global_mode(df: DataFrame, c: str):
    """Most common non-null value of a column (ties to the smallest), or None."""
    row = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__cnt"))
           .agg(F.min(F.struct((-F.col("__cnt")).alias("neg"), F.col(c).alias("v"))).alias("b"))
           .select("b.v").first())
    return None if row is None else row[0]


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with each column's overall most common value (a scalar per column)."""
    fills = {}
    for c in columns:
        v = global_mode(df, c)
        if v is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, cnt, share of non-null rows) for text-castable columns, one shuffle."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")
    counts = (df.select(pairs).select("p.*").filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt")))
    per_col = Window.partitionBy("column")
    return counts.withColumn("share", F.col("cnt") / F.sum("cnt").over(per_col))


def frequency_encode(df: DataFrame, columns: list[str], suffix: str = "_FE") -> DataFrame:
    """Add ``<c>_FE``: the share of non-null rows holding the row's value; -1 encodes as -1."""
    freq = value_frequencies(df, columns).cache()
    out, unpack = pack(df, [c for c in df.columns if c not in columns])
    for c in columns:
        table = freq.filter(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("share").alias(f"__f_{c}"))
        out = lookup_join(out.withColumn(f"__v_{c}", F.col(c).cast("string")), table, f"__v_{c}", "left")
        enc = F.when(F.col(f"__v_{c}") == "-1", F.lit(-1.0)).otherwise(F.col(f"__f_{c}"))
        out = out.withColumn(f"{c}{suffix}", enc.cast("double")).drop(f"__v_{c}", f"__f_{c}")
    return unpack(out)


def label_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, code): distinct texts (null as 'nan') numbered 0..n-1 in code-point order.

    The distinct values are dealt to ranges and numbered within each; the totals
    of a column's earlier ranges are added, so no task sorts a whole dictionary.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value"))
        for c in columns
    ])).alias("p")
    distinct = df.select(pairs).select("p.*").distinct()
    ranges = staged(distinct.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()),
                    "dictionary-ranges")
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("column", "range").count()
              .select("column", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("column", "range").orderBy("value")) - 1
    numbered = ranges.withColumn("within", within).join(before, ["column", "range"])
    return numbered.select("column", "value", (F.col("before") + F.col("within")).cast("int").alias("code"))


def label_encode(df: DataFrame, columns: list[str], dictionary: DataFrame | None = None) -> DataFrame:
    """Replace each column by its code from the dictionary (fitted on ``df`` when not given)."""
    dictionary = (dictionary if dictionary is not None else label_dictionary(df, columns)).cache()
    out, unpack = pack(df, [c for c in df.columns if c not in columns])
    for c in columns:
        table = dictionary.filter(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}"))
        out = out.withColumn(f"__v_{c}", F.coalesce(F.col(c).cast("string"), F.lit("nan")))
        out = lookup_join(out, table, f"__v_{c}", "left")
        out = out.withColumn(c, F.col(f"__c_{c}")).drop(f"__v_{c}", f"__c_{c}")
    return unpack(out)


def collapse_rare(df: DataFrame, c: str, threshold: int, label: str = "Others") -> DataFrame:
    """Values seen fewer than ``threshold`` times become ``label``; null stays null."""
    frequent = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__cnt"))
                .filter(F.col("__cnt") >= threshold).select(F.col(c).alias("__keep"), F.lit(True).alias("__frequent")))
    out = lookup_join(df.withColumn("__keep", F.col(c)), frequent, "__keep", "left")
    return out.withColumn(
        c, F.when(F.col(c).isNull(), F.col(c)).when(F.col("__frequent"), F.col(c)).otherwise(F.lit(label))
    ).drop("__keep", "__frequent")


def rare_threshold(rows: int, per_million: int = 1000) -> int:
    """The rare-value cut scaled to the table: ``per_million`` per million rows, at least 2."""
    return max(2, int(round(per_million * rows / 1_000_000)))
