"""URL filtering by dated lists: which entries were active when a page was fetched.

List entries carry a date and say that a pattern was added or removed.  Each
addition becomes a validity interval that ends at the pattern's next change.
An as-of join then gives every capture the entries that cover its address at
its fetch time.  A pattern is a host, which covers its subdomains, or a host
with the beginning of a path.  The longest pattern decides; at equal length an
allowing list wins.  Every step is a DataFrame expression.

Captures without an address or fetch time match nothing and are kept.  Captures
equal in id, address and time are one.  Entries that lack a pattern, date or
action are ignored; of changes of one pattern at one moment an addition wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without a final dot; empty where there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, ADDRESS, 1)), r"\.$", "")


def patterns_of(url: Column) -> Column:
    """All patterns that would cover an address: parent hosts, and the host with each beginning of its path."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.filter(F.split(F.regexp_extract(url, ADDRESS, 2), "/"), lambda p: p != "")
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, k), "/"))))
    return F.when(host != "", F.concat(parents, F.coalesce(paths, F.array().cast("array<string>"))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list, allows, pattern, valid_from, valid_to) of entries (list, allows, pattern, added, listed_at)."""
    changes = (entries.where("pattern is not null and listed_at is not null and added is not null")
               .groupBy("list", "pattern", "listed_at")
               .agg(F.max("added").alias("added"), F.max(F.coalesce("allows", F.lit(False))).alias("allows")))
    next_change = F.lead("listed_at").over(Window.partitionBy("list", "pattern").orderBy("listed_at"))
    return (changes.withColumn("valid_to", next_change).where("added")
            .select("list", "allows", "pattern", F.col("listed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: the deciding entry, how many were active, and whether the page is blocked."""
    intervals = validity_intervals(entries)
    wanted = captures.select(F.col(id_col).alias("capture_id"), F.col(url_col).alias("url"),
                             F.col(time_col).alias("fetched_at"))
    keyed = wanted.select("*", F.explode_outer(F.array_distinct(patterns_of(F.col("url")))).alias("covered_by"))
    active = ((keyed["covered_by"] == intervals["pattern"]) & (keyed["fetched_at"] >= intervals["valid_from"])
              & (intervals["valid_to"].isNull() | (keyed["fetched_at"] < intervals["valid_to"])))
    rank = F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern"), "allows", "pattern", "list"))
    decided = keyed.join(intervals, active, "left").groupBy("capture_id", "url", "fetched_at").agg(
        F.count("pattern").alias("n_active"), F.max(rank).alias("best"))
    return decided.select(F.col("capture_id").alias(id_col), "fetched_at", host_of(F.col("url")).alias("host"), "n_active",
                          F.col("best.pattern").alias("pattern"), F.col("best.list").alias("list"),
                          F.coalesce(~F.col("best.allows"), F.lit(False)).alias("blocked"))
