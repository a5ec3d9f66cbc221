"""Keys delivered twice, splits by cut value, and tied quantile edges, on small rows made for the tests."""

from pyspark.sql import functions as F
from riskframe.plans.splits import chronological_assign, stratified_assign
from riskframe.sources.tables import distinct_by_key


def test_rows_without_a_key_stay_for_few_and_many_repeated_keys(spark):
    for repeated in (1, 400):
        rows = [(k, k * 2) for k in range(500)] + [(k, k * 2) for k in range(repeated)] + [(None, 1), (None, 1)]
        got = distinct_by_key(spark.createDataFrame(rows, "TransactionID long, x long")).collect()
        assert len(got) == 502 and sum(r.TransactionID is None for r in got) == 2


def test_chronological_split_follows_time_and_not_ids(spark):
    # ids run against time, and two rows share a second at the cut
    rows = [(100 - i, min(i, 6) * 10) for i in range(8)]
    got = chronological_assign(spark.createDataFrame(rows, "TransactionID long, TransactionDT long")).collect()
    assert {r.TransactionID: r.split for r in got} == {
        100: "train", 99: "train", 98: "train", 97: "train", 96: "train", 95: "train", 93: "valid", 94: "valid"}


def test_stratified_split_keeps_class_shares(spark):
    df = spark.range(1000).select(F.col("id").alias("TransactionID"), (F.col("id") % 10 == 0).cast("int").alias("isFraud"))
    counts = {(r.isFraud, r.split): r["count"] for r in stratified_assign(df).groupBy("isFraud", "split").count().collect()}
    assert counts == {(0, "valid"): 225, (0, "train"): 675, (1, "valid"): 25, (1, "train"): 75}
