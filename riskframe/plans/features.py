"""Feature tables for the models: one-hot, engineered, and transactions only.

Each builder declares the whole feature plan as DataFrame operations, then
writes the result once to the shared checkpoint folder and reads it back, so
the many fits that follow start from a short lineage that survives executor
loss.  Built tables are remembered per (session, folder) within a process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import rules
from riskframe.operators import encode, groups
from riskframe.operators.boosting import fill_sentinels
from riskframe.operators.joins import wide_join
from riskframe.plans import cleaning, derive
from riskframe.plans.columns import FAMILIES, pruned_columns
from riskframe.plans.splits import stratified_assign
from riskframe.session import TRAINING_ROWS_PER_TASK, staged
from riskframe.sources.tables import KEY, LABEL, TIME, load_both_transactions, load_identity, load_transactions, table_path

_BUILT: dict = {}

# Columns that are never model features.
NON_FEATURES = {KEY, LABEL, "split", "fold", "__w"}


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table under the checkpoint folder and read it back (cuts the lineage)."""
    return staged(df, name, TRAINING_ROWS_PER_TASK)


def tables_version(spark: SparkSession, folder: str) -> tuple:
    """What identifies the exports of a folder as they are now: session, files and their times.

    Built tables and fitted models are reused only while this stays the same.
    """
    files = []
    for name in ("txn_train", "txn_test", "ident_train", "ident_test"):
        # lists the files; their contents are not read
        listed = spark.read.format("binaryFile").load(table_path(folder, name)).select("path", "length", "modificationTime")
        files += [tuple(r) for r in listed.collect()]
    return spark.sparkContext.applicationId, folder, tuple(sorted(files))


def _memo(spark, folder, name, build):
    key = (tables_version(spark, folder), name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def drop_list(spark: SparkSession, folder: str) -> list[str]:
    """The redundant V, C and D columns found by correlation pruning of the labelled table."""
    return _memo(spark, folder, "drop_list", lambda: pruned_columns(spark, folder))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in NON_FEATURES]


def onehot_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned transactions joined to cleaned identity, sentinels filled, stratified split assigned.

    Rows: distinct labelled ('train' / 'valid') and unlabelled ('test')
    transactions.  Text columns stay text; the model pipeline one-hot encodes
    them with categories fitted on labelled rows only.
    """
    def build():
        drop = drop_list(spark, folder)
        parts = []
        for which in ("train", "test"):
            txn = cleaning.clean_transactions(load_transactions(spark, folder, which), drop)
            ident = load_identity(spark, folder, which)
            ident = cleaning.fill_identity(cleaning.clean_identity_table(ident.withColumn(
                "DeviceType", F.when(F.col("DeviceType").isNull() & (F.col("id_31") == cleaning.DESKTOP_BROWSER),
                                     F.lit("desktop")).otherwise(F.col("DeviceType")))))
            parts.append(wide_join(txn, ident, KEY))
        train, test = parts
        train = stratified_assign(train)
        test = test.withColumn(LABEL, F.lit(None).cast("int")).withColumn("split", F.lit("test"))
        both = train.unionByName(test)
        both = fill_sentinels(both, feature_columns(both))
        return materialize(spark, both, "onehot_features")
    return _memo(spark, folder, "onehot", build)


def onehot_features(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hot feature table with the labelled categories' indicator positions per row."""
    t = onehot_feature_table(spark, folder)
    text = [c for c, typ in t.dtypes if typ == "string" and c not in NON_FEATURES]
    model = encode.fit_one_hot(t.filter(F.col(LABEL).isNotNull()), text)
    sizes = [len(lbl) for lbl in model.labelsArray]
    offsets = [sum(sizes[:i]) for i in range(len(sizes))]
    indexed = model.transform(t)
    slots = [F.when(F.col(f"{c}__idx") < n, (F.col(f"{c}__idx") + off).cast("int"))
             for c, n, off in zip(text, sizes, offsets)]
    positions = F.filter(F.array(*slots), lambda x: x.isNotNull())
    return indexed.select(*t.columns, positions.alias("onehot_positions"))


def transaction_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned transactions only, plus the fractional day, with a chronological split."""
    def build():
        from riskframe.plans.splits import chronological_assign
        drop = drop_list(spark, folder)
        parts = []
        for which in ("train", "test"):
            raw = load_transactions(spark, folder, which)
            raw = raw.withColumn("day_fraction", rules.fractional_part(F.col(TIME) / 86400.0))
            # cleaning turns the time into a day number; the split needs the seconds
            parts.append(cleaning.clean_transactions(raw.withColumn("__dt", F.col(TIME)), drop))
        train, test = parts[0], parts[1].drop("__dt")
        train = chronological_assign(train, time="__dt").drop("__dt")
        test = test.withColumn(LABEL, F.lit(None).cast("int")).withColumn("split", F.lit("test"))
        both = train.unionByName(test)
        both = fill_sentinels(both, feature_columns(both))
        return materialize(spark, both, "transaction_features")
    return _memo(spark, folder, "transaction", build)


def transaction_features_raw(df: DataFrame, drop: list[str]) -> DataFrame:
    """The transaction-only feature steps for new rows (used when scoring arrivals)."""
    out = df.withColumn("day_fraction", rules.fractional_part(F.col(TIME) / 86400.0))
    out = cleaning.clean_transactions(out, drop)
    return fill_sentinels(out, feature_columns(out))


ENGINEERED_DROPS = (["TransactionDT", "ts", "dist2", "D6", "D7", "D8", "D9", "D12", "D13", "D14",
                     "id_07", "id_08", "id_18", "id_21", "id_22", "id_23", "id_24", "id_25", "id_26", "id_27"]
                    + [f"card{i}" for i in range(1, 7)])
ENGINEERED_FE = ["amt_bin", "P_emaildomain", "R_emaildomain", "DeviceType", "DeviceInfo", "card4", "card6"] + \
    [f"M{i}" for i in range(1, 10)]


def engineered_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The engineered features on stacked labelled and unlabelled rows.

    The recipe: card modes, identity bins and fills, calendar, amount fraction and bin,
    device text, null-group components, mail providers, crosses and group ratios (on the
    mode-filled cards), frequency codes, drops, then label codes for remaining text.  Two
    components say little about a large null group, so the V columns that pruning keeps
    stay beside them.  Distinct transactions are written once.  Steps then read only
    their own columns: the C, D and V columns, most of the table, take no part in the
    many joins and come back by row number after the others.
    """
    def build():
        source = load_both_transactions(spark, folder).withColumn("__row", F.monotonically_increasing_id())
        first = materialize(spark, source, "engineered_source")
        signals = [c for f in FAMILIES.values() for c in f]
        t = groups.group_mode(first.drop(*[c for c in signals if c != "D15"]), "card1", derive.CARD_MODE_COLUMNS)
        t = groups.impute_mode(t, derive.CARD_MODE_COLUMNS)
        ident = load_identity(spark, folder, "train").unionByName(load_identity(spark, folder, "test"))
        t = wide_join(t, ident, KEY)
        t = t.withColumns({"id_13": rules.id13_bin("id_13"), "id_14": F.col("id_14") / 60.0,
                           "id_33": rules.screen_class("id_33"), "id_34": rules.strip_prefix("id_34"),
                           "id_31": rules.browser_family("id_31")})
        t = cleaning.fill_identity(t)
        t = t.withColumns(derive.calendar_columns())
        t = t.withColumn("amt_fraction", rules.fractional_part("TransactionAmt"))
        edges = encode.quantile_edges(first.select("TransactionAmt"), "TransactionAmt", 15)
        t = t.withColumn("amt_bin", encode.bin_by_edges("TransactionAmt", edges))
        t = t.withColumn("DeviceInfo", rules.device_text("DeviceInfo"))
        t = groups.collapse_rare(t, "DeviceInfo", groups.rare_threshold(t.count()))
        # cut the lineage before the many joins that follow
        t = materialize(spark, t, "engineered_stage1")
        layout = [c for c in first.columns if c != "__row"] + [c for c in t.columns if c not in first.columns]
        ratio_inputs = t.select(KEY, "TransactionAmt", "D15", "card1", "card2", "card3", "card4", "addr1",
                                "addr2", "id_02")
        ratios = groups.ratios_to_groups(ratio_inputs, derive.RATIO_SPECS).select(
            KEY, *[name for _, _, _, name in derive.RATIO_SPECS])
        wide, _ = derive.component_columns(first.select(KEY, *derive.V_COLUMNS), derive.V_COLUMNS)
        redundant = set(drop_list(spark, folder)) & set(derive.V_COLUMNS)
        carried = [c for c in signals if c not in redundant and c not in ENGINEERED_DROPS]
        t = wide_join(t.drop("D15"), wide, KEY)
        t = t.withColumns({"P_emaildomain": rules.email_provider("P_emaildomain", True),
                           "R_emaildomain": rules.email_provider("R_emaildomain", False)})
        t = t.withColumns(derive.cross_columns(t))
        t = t.join(ratios, KEY, "left")
        t = materialize(spark, t, "engineered_stage2")
        t = groups.frequency_encode(t, ENGINEERED_FE)
        t = t.drop(*[c for c in ENGINEERED_DROPS if c in t.columns])
        t = materialize(spark, t, "engineered_stage3")
        text = [c for c, typ in t.dtypes if typ == "string" and c not in NON_FEATURES]
        t = groups.label_encode(t, text)
        t = t.drop("amt_bin")
        order = [c for c in layout if c in carried or c in t.columns]
        order += [c for c in t.columns if c not in layout and c != "__row"]
        t = wide_join(first.select("__row", *carried), t, "__row", "inner").select(*order)
        t = fill_sentinels(t, feature_columns(t))
        return materialize(spark, t, "engineered_features")
    return _memo(spark, folder, "engineered", build)


def engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """The engineered feature table (one row per distinct transaction of both tables)."""
    return engineered_feature_table(spark, folder)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Both transaction files cleaned by the preset, with the computed redundant columns dropped.

    Addresses and mail domains are bucketed, card and flag texts coded, seconds turned into a
    day number; ``source`` tells labelled from unlabelled rows.
    """
    drop = drop_list(spark, folder)
    parts = [cleaning.clean_transactions(load_transactions(spark, folder, which), drop)
             .withColumn("source", F.lit(which)) for which in ("train", "test")]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)
