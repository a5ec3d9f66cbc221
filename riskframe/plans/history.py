"""What was known of a card group before each of its transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import KEY, TIME, load_both_transactions

DAY, WEEK = 86_400, 604_800


def group_history(t: DataFrame, group: str = "card1", time: str = TIME, amount: str = "TransactionAmt") -> DataFrame:
    """Add counts, amounts and the last time of earlier rows of the same group.

    Rows of one second don't see each other, so rows are first totalled per
    group and second.  A week of seconds is one window partition, to which the
    week before is added, as a seven-day window reaches no further; totals of
    whole weeks give the rest.  However many rows a group has, no task gets more
    than two weeks of its seconds.  Rows without a group or time have no history.
    """
    n, amounts, total = F.count(F.lit(1)), F.count(amount), F.sum(amount)
    seconds = (t.where(F.col(group).isNotNull() & F.col(time).isNotNull())
               .groupBy(group, time).agg(n.alias("n"), amounts.alias("n_amounts"), total.alias("total"))
               .withColumn("week", F.floor(F.col(time) / WEEK)))

    weeks = seconds.groupBy(group, "week").agg(F.sum("n").alias("n"), F.sum("n_amounts").alias("n_amounts"),
                                               F.sum("total").alias("total"), F.max(time).alias("last"))
    earlier = Window.partitionBy(group).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select(group, "week", *[F.sum(c).over(earlier).alias(f"{c}_weeks") for c in ("n", "n_amounts", "total")],
                         F.max("last").over(earlier).alias("last_weeks"))

    seen = seconds.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("week", F.col("week") + F.col("shift"))
    by_time = Window.partitionBy(group, "week").orderBy(time)
    day, seven = by_time.rangeBetween(-DAY, -1), by_time.rangeBetween(-WEEK, -1)
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)

    def this_week(c: str):
        return F.sum(F.when(F.col("shift") == 0, F.col(c))).over(before).alias(f"{c}_week")

    seen = seen.select(
        group, time, "week", "shift", this_week("n"), this_week("n_amounts"), this_week("total"),
        F.max(time).over(before).alias("last_week"), F.sum("n").over(day).alias("count_1d"), F.sum("total").over(day).alias("amount_1d"),
        F.sum("n").over(seven).alias("count_7d"), F.sum("total").over(seven).alias("amount_7d")).where("shift = 0")

    def both(c: str, zero):
        return F.coalesce(f"{c}_week", F.lit(zero)) + F.coalesce(f"{c}_weeks", F.lit(zero))

    known = seen.join(weeks, [group, "week"]).select(
        group, time, both("n", 0).alias("prior_count"), F.coalesce("last_week", "last_weeks").alias("last"),
        "count_1d", "amount_1d", "count_7d", "amount_7d", F.try_divide(both("total", 0.0), both("n_amounts", 0)).alias("prior_mean"))
    return t.join(known, [group, time], "left").withColumns({
        "prior_count": F.coalesce("prior_count", F.lit(0)).cast("long"),
        "seconds_since_last": F.col(time) - F.col("last"),
        **{c: F.coalesce(c, F.lit(0)).cast("long") for c in ("count_1d", "count_7d")},
        **{c: F.coalesce(c, F.lit(0.0)) for c in ("amount_1d", "amount_7d")},
        f"{amount}_to_prior_mean": F.try_divide(F.col(amount), F.col("prior_mean"))}).drop("last", "prior_mean")


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with the earlier activity of its card group, over labelled and unlabelled rows."""
    t = staged(load_both_transactions(spark, folder, [KEY, TIME, "card1", "TransactionAmt"]), "card-times")
    return group_history(t).select(
        KEY, "card1", "prior_count", "seconds_since_last", "count_1d", "amount_1d", "count_7d", "amount_7d",
        F.col("TransactionAmt_to_prior_mean").alias("amount_to_prior_mean"))


CARD_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT AS dt, card1, TransactionAmt AS amt FROM txn_train
           UNION SELECT DISTINCT TransactionID, TransactionDT, card1, TransactionAmt FROM txn_test)
SELECT TransactionID, card1, count(*) OVER past AS prior_count, dt - max(dt) OVER past AS seconds_since_last,
  count(*) OVER day AS count_1d, coalesce(sum(amt) OVER day, 0) AS amount_1d,
  count(*) OVER week AS count_7d, coalesce(sum(amt) OVER week, 0) AS amount_7d,
  amt / nullif(avg(amt) OVER past, 0) AS amount_to_prior_mean
FROM t WINDOW past AS (PARTITION BY card1 ORDER BY dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  day AS (PARTITION BY card1 ORDER BY dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
  week AS (PARTITION BY card1 ORDER BY dt RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
"""
