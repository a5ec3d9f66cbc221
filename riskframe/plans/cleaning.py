"""Cleaning jobs: bucket, map, classify and fill transaction and identity columns.

Every job is a projection of native expressions over the table (no shuffle),
except where a statistic is needed (a mean, a frequency), which is one
aggregate joined back or inlined as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskframe.functions import rules
from riskframe.operators.groups import collapse_rare as collapse_rare_op
from riskframe.operators.groups import rare_threshold
from riskframe.session import scratch_path
from riskframe.sources.tables import KEY, load_identity, load_transactions, read_table

# Identity columns dropped by the cleaning preset (mostly null or unused).
IDENTITY_DROPS = ["id_03", "id_04", "id_07", "id_08", "id_09", "id_10", "id_18", "id_21", "id_22",
                  "id_23", "id_24", "id_25", "id_26", "id_27", "id_30", "id_32"]

# Constant fills of the identity preset.
IDENTITY_CONSTANT_FILLS = {"DeviceType": "desktop", "id_15": "Unknown", "id_16": "NotFound",
                           "id_29": "NotFound", "id_28": "New", "id_35": "F", "id_36": "F",
                           "id_38": "F", "id_37": "T", "id_05": 0.0, "id_06": 0.0, "id_11": 100.0}
# Identity columns filled with their own mean.
IDENTITY_MEAN_FILLS = ["id_02", "id_17", "id_19", "id_20"]

# A missing device type is set from this browser text before the constant fill.
DESKTOP_BROWSER = "ie 11.0 for desktop"


def address_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Keep frequent address codes as text; the rest, null included, become 'Others'."""
    t = load_transactions(spark, folder, "train").select(KEY, "addr1", "addr2")
    return t.select(KEY, rules.keep_list_bucket("addr1", rules.ADDR1_KEEP).alias("addr1_bucket"),
                    rules.keep_list_bucket("addr2", rules.ADDR2_KEEP).alias("addr2_bucket"))


def email_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Payer and recipient mail domains mapped to providers and keep-lists."""
    t = load_transactions(spark, folder, "train").select(KEY, "P_emaildomain", "R_emaildomain")
    return t.select(KEY, rules.email_provider("P_emaildomain", payer=True).alias("P_provider"),
                    rules.email_provider("R_emaildomain", payer=False).alias("R_provider"))


FLAG_COLUMNS = ["card4", "card6"] + [f"M{i}" for i in range(1, 10)]


def card_flag_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Card network, card kind and match flags replaced by integer codes from one dictionary."""
    t = load_transactions(spark, folder, "train").select(KEY, *FLAG_COLUMNS)
    return t.select(KEY, *[rules.dictionary_code(c).alias(c) for c in FLAG_COLUMNS])


def _identity(spark, folder, *cols):
    return load_identity(spark, folder, "train").select(KEY, *cols)


def browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """Browser family of each identity row."""
    return _identity(spark, folder, "id_31").select(KEY, rules.browser_family("id_31").alias("family"))


def browser_version(spark: SparkSession, folder: str) -> DataFrame:
    """Browser version of each identity row."""
    return _identity(spark, folder, "id_31").select(KEY, rules.browser_version("id_31").alias("version"))


def device_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Device brand of each identity row."""
    return _identity(spark, folder, "DeviceInfo").select(KEY, rules.device_brand("DeviceInfo").alias("brand"))


def resolution_class(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel count and screen class of each identity row."""
    return _identity(spark, folder, "id_33").select(
        KEY, rules.screen_pixels("id_33").alias("pixels"), rules.screen_class("id_33").alias("screen_class"))


def id13_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled right-closed bins of id_13 (null counts as -1)."""
    return _identity(spark, folder, "id_13").select(KEY, rules.id13_bin("id_13").alias("bin"))


def fill_identity(df: DataFrame) -> DataFrame:
    """Conditional device type, constant fills and own-table mean fills (one aggregate)."""
    means = df.agg(*[F.avg(c).alias(c) for c in IDENTITY_MEAN_FILLS]).first()
    cols = {"DeviceType": F.when(F.col("DeviceType").isNull() & (F.col("id_31") == DESKTOP_BROWSER),
                                 F.lit("desktop")).otherwise(F.col("DeviceType"))}
    out = df.withColumns(cols)
    fills = dict(IDENTITY_CONSTANT_FILLS)
    for c in IDENTITY_MEAN_FILLS:
        if means[c] is not None:
            fills[c] = float(means[c])
    return out.fillna({k: v for k, v in fills.items() if k in out.columns})


def identity_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Identity rows with constant, conditional and mean fills applied."""
    ident = load_identity(spark, folder, "train")
    cols = ["DeviceType", "id_15", "id_16", "id_29", "id_28", "id_35", "id_36", "id_37", "id_38",
            "id_05", "id_06", "id_11", "id_02", "id_17", "id_19", "id_20"]
    return fill_identity(ident).select(KEY, *cols)


def collapse_rare(spark: SparkSession, folder: str) -> DataFrame:
    """Rare device texts (under 1000 per million rows) become 'Others'."""
    ident = _identity(spark, folder, "DeviceInfo")
    threshold = rare_threshold(ident.count())
    return collapse_rare_op(ident, "DeviceInfo", threshold)


def clean_identity_table(df: DataFrame) -> DataFrame:
    """The identity cleaning preset applied to one table (means from that table)."""
    out = df.drop(*[c for c in IDENTITY_DROPS if c in df.columns])
    out = out.withColumns({
        "id_31": rules.browser_family("id_31"),
        "DeviceInfo": rules.device_brand("DeviceInfo"),
        "id_33": rules.screen_class("id_33"),
        "id_13": rules.id13_bin("id_13"),
        "id_14": F.col("id_14") / 60.0,
        "id_34": rules.strip_prefix("id_34"),
    })
    return out


def clean_identity_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Both identity tables cleaned separately, stacked with a source column."""
    parts = []
    for which, source in (("train", "train"), ("test", "test")):
        ident = load_identity(spark, folder, which)
        # the conditional device-type fill reads the raw browser text, so it runs first
        dev = F.when(F.col("DeviceType").isNull() & (F.col("id_31") == DESKTOP_BROWSER), F.lit("desktop")) \
            .otherwise(F.col("DeviceType"))
        ident = ident.withColumn("DeviceType", dev)
        cleaned = fill_identity(clean_identity_table(ident))
        parts.append(cleaned.withColumn("source", F.lit(source)))
    return parts[0].unionByName(parts[1])


CLEAN_IDENTITY_COLUMNS = ["TransactionID", "id_01", "id_02", "id_05", "id_06", "id_11", "id_12", "id_13",
                          "id_14", "id_15", "id_16", "id_17", "id_19", "id_20", "id_28", "id_29", "id_31",
                          "id_33", "id_34", "id_35", "id_36", "id_37", "id_38", "DeviceType", "DeviceInfo",
                          "source"]


def clean_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned identity tables, written under the checkpoint folder and read back."""
    out = clean_identity_frames(spark, folder).select(*CLEAN_IDENTITY_COLUMNS)
    path = scratch_path(spark, "clean_identity")
    out.write.partitionBy("source").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_IDENTITY_COLUMNS)


def identity_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Both identity tables under the labelled table's headers, with a source column."""
    train = load_identity(spark, folder, "train").withColumn("source", F.lit("train"))
    test = load_identity(spark, folder, "test").withColumn("source", F.lit("test"))
    return train.unionByName(test)


IDENTITY_SCHEMA = StructType(
    [StructField("TransactionID", LongType(), True)]
    + [StructField(f"id_{i:02d}", StringType() if i in (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)
                   else DoubleType(), True) for i in range(1, 39)]
    + [StructField("DeviceType", StringType(), True), StructField("DeviceInfo", StringType(), True)])


def read_identity_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one identity export by position under the declared schema.

    The file's own headers may differ; a file with a different column count
    is rejected as a whole.  Values are cast to the declared types.
    """
    raw = read_table(spark, folder, name)
    if len(raw.columns) != len(IDENTITY_SCHEMA.fields):
        raise ValueError(f"{name}: {len(raw.columns)} columns, expected {len(IDENTITY_SCHEMA.fields)}")
    named = raw.toDF(*IDENTITY_SCHEMA.fieldNames())
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in IDENTITY_SCHEMA.fields])


def ingest_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Validated identity table: declared schema, keys checked, orphans flagged, quarantine kept apart."""
    parts = []
    base = scratch_path(spark, "ingest_identity")
    for which in ("train", "test"):
        ident = read_identity_export(spark, folder, f"ident_{which}")
        ident.filter(F.col(KEY).isNull()).write.parquet(f"{base}/quarantine/{which}")
        keyed = ident.filter(F.col(KEY).isNotNull())
        txn_keys = read_table(spark, folder, f"txn_{which}").select(KEY).distinct() \
            .withColumn("__present", F.lit(True))
        flagged = keyed.join(txn_keys, KEY, "left").withColumn(
            "orphan", F.col("__present").isNull()).drop("__present")
        parts.append(flagged.withColumn("source", F.lit(which)))
    out = parts[0].unionByName(parts[1])
    cols = IDENTITY_SCHEMA.fieldNames() + ["source", "orphan"]
    out.select(*cols).write.partitionBy("source").parquet(f"{base}/identity")
    return spark.read.parquet(f"{base}/identity").select(*cols)


def clean_transactions(df: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """The transaction cleaning preset: drop redundant columns, bucket addresses and mails,
    code cards and flags, and turn seconds into a day number."""
    out = df.drop(*[c for c in (drop or []) if c in df.columns])
    cols = {
        "addr1": rules.keep_list_bucket("addr1", rules.ADDR1_KEEP),
        "addr2": rules.keep_list_bucket("addr2", rules.ADDR2_KEEP),
        "P_emaildomain": rules.email_provider("P_emaildomain", payer=True),
        "R_emaildomain": rules.email_provider("R_emaildomain", payer=False),
        "TransactionDT": F.floor(F.col("TransactionDT") / 86400).cast("long"),
    }
    for c in FLAG_COLUMNS:
        if c in out.columns:
            cols[c] = rules.dictionary_code(c)
    return out.withColumns({k: v for k, v in cols.items() if k in out.columns})


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else repr(v) for v in values)


def _email_sql(col: str, payer: bool) -> str:
    mapped = (f"CASE WHEN {col} IN ({_sql_list(rules.GOOGLE_DOMAINS)}) THEN 'Google' "
              f"WHEN {col} IN ({_sql_list(rules.YAHOO_DOMAINS)}) THEN 'Yahoo' "
              f"WHEN {col} IN ({_sql_list(rules.MICROSOFT_DOMAINS)}) THEN 'Microsoft' "
              + (f"WHEN {col} IN ({_sql_list(rules.ANON_DOMAINS)}) THEN 'Anon' " if payer else "")
              + f"ELSE {col} END")
    keep = rules.PAYER_KEEP if payer else rules.RECIPIENT_KEEP
    return f"CASE WHEN ({mapped}) IN ({_sql_list(keep)}) THEN ({mapped}) ELSE 'Other' END"


def _brand_sql(col: str) -> str:
    low = f"lower({col})"
    parts = []
    for brand, subs, prefixes in rules.DEVICE_RULES:
        conds = [f"contains({low}, '{s}')" for s in subs] + [f"starts_with({low}, '{p}')" for p in prefixes]
        parts.append(f"WHEN {' OR '.join(conds)} THEN '{brand}'")
    return f"COALESCE(CASE {' '.join(parts)} END, 'other')"


def _codes_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in rules.CARD_FLAG_CODES.items())
    return f"CAST(CASE {whens} END AS INTEGER)"


# Reference SQL (DuckDB, tables as views under their names) for the cleaning jobs.
ADDRESS_BUCKETS_SQL = f"""
SELECT DISTINCT TransactionID,
  CASE WHEN addr1 IN ({_sql_list(rules.ADDR1_KEEP)}) THEN CAST(addr1 AS VARCHAR) ELSE 'Others' END AS addr1_bucket,
  CASE WHEN addr2 IN ({_sql_list(rules.ADDR2_KEEP)}) THEN CAST(addr2 AS VARCHAR) ELSE 'Others' END AS addr2_bucket
FROM txn_train
"""

EMAIL_PROVIDER_SQL = f"""
SELECT DISTINCT TransactionID, {_email_sql('P_emaildomain', True)} AS P_provider,
  {_email_sql('R_emaildomain', False)} AS R_provider
FROM txn_train
"""

CARD_FLAG_CODES_SQL = ("SELECT DISTINCT TransactionID, "
                       + ", ".join(f"{_codes_sql(c)} AS {c}" for c in FLAG_COLUMNS) + " FROM txn_train")

BROWSER_FAMILY_SQL = ("SELECT TransactionID, CASE WHEN id_31 IS NULL THEN 'misc' "
                      + " ".join(f"WHEN contains(lower(id_31), '{b}') THEN '{b}'" for b in rules.BROWSERS)
                      + " ELSE 'other' END AS family FROM ident_train")

DEVICE_BRAND_SQL = f"SELECT TransactionID, {_brand_sql('DeviceInfo')} AS brand FROM ident_train"

RESOLUTION_CLASS_SQL = """
WITH p AS (
  SELECT TransactionID,
    CASE WHEN id_33 IS NULL THEN -1
         WHEN regexp_full_match(id_33, '(\\d+)x(\\d+)')
           THEN TRY_CAST(regexp_extract(id_33, '^(\\d+)x', 1) AS BIGINT)
              * TRY_CAST(regexp_extract(id_33, 'x(\\d+)$', 1) AS BIGINT)
    END AS pixels
  FROM ident_train)
SELECT TransactionID, pixels,
  CASE WHEN pixels > -10 AND pixels <= 0 THEN 'NA'
       WHEN pixels > 0 AND pixels <= 921600 THEN 'SD'
       WHEN pixels > 921600 AND pixels <= 2073600 THEN 'HD'
       WHEN pixels > 2073600 AND pixels <= 3686400 THEN 'FHD'
       WHEN pixels > 3686400 AND pixels <= 8294400 THEN 'QHD'
       WHEN pixels > 8294400 AND pixels <= 14745600 THEN '4K'
       WHEN pixels > 14745600 AND pixels <= 150000000 THEN '5K' END AS screen_class
FROM p
"""

ID13_BINS_SQL = """
SELECT TransactionID,
  CAST(CASE WHEN v > -10 AND v <= 0 THEN 0 WHEN v > 0 AND v <= 25 THEN 1
            WHEN v > 25 AND v <= 50 THEN 2 WHEN v > 50 AND v <= 100 THEN 3 END AS DOUBLE) AS bin
FROM (SELECT TransactionID, COALESCE(id_13, -1) AS v FROM ident_train)
"""

COLLAPSE_RARE_SQL = """
WITH c AS (SELECT DeviceInfo, COUNT(*) AS n FROM ident_train WHERE DeviceInfo IS NOT NULL GROUP BY 1),
     t AS (SELECT GREATEST(2, CAST(ROUND(1000.0 * COUNT(*) / 1000000) AS BIGINT)) AS th FROM ident_train)
SELECT i.TransactionID,
  CASE WHEN i.DeviceInfo IS NULL THEN NULL WHEN c.n >= t.th THEN i.DeviceInfo ELSE 'Others' END AS DeviceInfo
FROM ident_train i LEFT JOIN c ON i.DeviceInfo = c.DeviceInfo, t
"""
