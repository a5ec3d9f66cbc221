"""Tables written for later jobs: how they are dealt to tasks."""

from riskframe import session


def test_rows_of_a_training_table_are_spread_by_their_number(spark):
    rows = spark.range(0, 20_000, 1, 4).selectExpr("id", "0 AS same")
    tasks = 20
    read = session.staged(rows, "spread", rows_per_task=20_000 // tasks)
    assert read.sparkSession.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    sizes = [n for n in read.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert sum(sizes) == 20_000 and max(sizes) <= 2 * 20_000 // tasks
