"""Remove benchmark passages from training documents.

Benchmark items are cut into windows of 13 normalised words (an item of fewer
words is one window).  Their hashes set bits in a table that goes out to every
task; a document position is a candidate where the bits of its own window are
set.  Candidates are then verified: the words themselves must equal a window of
an item.  Every step is a DataFrame expression.

A word is a run of letters, digits and characters beyond ASCII; A-Z count as
lower case.  Null and empty texts have no words and are never contaminated.
Rows equal in id and text give one result row.  An empty benchmark leaves every
document clean; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import hash_filter, without_rows
from riskframe.session import staged
from riskframe.sources.tables import read_table

WINDOW = 13
NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Share of a document's words that a benchmark may cover before it counts as contaminated: one in 20.
WORDS_PER_HIT = 20
#: Bits of the candidate table for each window.
BITS_PER_WINDOW = 64


def words_of(text: Column) -> Column:
    """The words of a text, in their own case."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), NOT_A_WORD), "")


def _gram(words: Column, at: Column, length: int) -> Column:
    """The window at a position as text with A-Z lowered."""
    return F.translate(F.array_join(F.slice(words, at + 1, F.lit(length)), " "), ascii_uppercase, ascii_lowercase)


def _sketch(hashes: Column, at: Column, length: int) -> Column:
    """Hash of up to five words spread over the window at a position."""
    spread = sorted({k * (length - 1) // 4 for k in range(5)})
    return F.xxhash64(F.lit(length), *[hashes[at + k] for k in spread])


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _positions(words: Column, length: int) -> Column:
    """Starts of all windows of this length; an empty array where the words are fewer."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Distinct windows: gram, length, sketch and the ids of the items that hold them."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    items = items.withColumn("hashes", _word_hashes(F.col("words")))
    words, hashes = F.col("words"), F.col("hashes")
    short = [F.when(F.size(words) == n, F.array(F.struct(F.lit(n).alias("length"), _gram(words, F.lit(0), n).alias("gram"),
                                                         _sketch(hashes, F.lit(0), n).alias("sketch"))))
             for n in range(1, window)]
    full = F.transform(_positions(words, window),
                       lambda at: F.struct(F.lit(window).alias("length"), _gram(words, at, window).alias("gram"),
                                           _sketch(hashes, at, window).alias("sketch")))
    cut = items.select("item", F.explode(F.coalesce(*short, full)).alias("w")).select("item", "w.*")
    return cut.groupBy("gram", "length", "sketch").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, spans (start, length in words) and sorted items."""
    windows = staged(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    is_set = hash_filter(windows.select("sketch"), BITS_PER_WINDOW)
    words, hashes = F.col("words"), F.col("hashes")
    def candidates(n: int) -> Column:
        near = F.filter(_positions(words, n), lambda at: is_set(_sketch(hashes, at, n)))
        return F.transform(near, lambda at: F.struct(at.alias("at"), F.lit(n).alias("length"),
                                                     _gram(words, at, n).alias("gram")))

    found = F.concat(F.array().cast("array<struct<at:int,length:int,gram:string>>"), *map(candidates, lengths))
    scanned = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                           words_of(F.col(text_col)).alias("words"))
               .withColumn("hashes", _word_hashes(words))
               .select("doc_id", "text_hash", F.size(words).cast("long").alias("n_words"), found.alias("found"))
               .select("doc_id", "text_hash", "n_words", F.explode_outer("found").alias("c"))
               .select("doc_id", "text_hash", "n_words", "c.*"))
    verified = scanned.join(windows.select("gram", "length", "items"), ["gram", "length"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("at", "length"))
    return verified.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["at"] + span["length"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], span["at"])).alias("n"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def _judged(hits: DataFrame) -> DataFrame:
    """Rows of ``benchmark_hits`` with n_hit and contaminated."""
    return hits.withColumn("n_hit", _covered(F.col("spans"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: word and hit counts, the items found, and whether it counts as contaminated."""
    return _judged(benchmark_hits(docs, benchmark, window, id_col, text_col)).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all columns; rows are told apart by id and text."""
    found = staged(_judged(benchmark_hits(docs, benchmark, id_col=id_col, text_col=text_col))
                   .where("contaminated").select("doc_id", "text_hash"), "contaminated")
    return without_rows(docs, found, id_col, text_col)


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents (doc_id, text) with the words of every benchmark window taken out.

    A word goes with what stands between it and the next word.
    """
    hits = staged(benchmark_hits(docs, benchmark, id_col=id_col, text_col=text_col)
                  .where(F.size("spans") > 0).select("doc_id", "text_hash", "spans"), "benchmark-spans")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    same = rows["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(rows["text"]) == hits["text_hash"])
    joined = rows.join(hits, same, "left").select(rows["doc_id"], "text", "spans")
    pieces = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" + NOT_A_WORD[:-1] + "*)"), F.lit(1))
    head = F.regexp_extract("text", "^" + NOT_A_WORD[:-1] + "*", 0)
    kept = F.filter(pieces, lambda piece, at: ~F.exists(
        "spans", lambda span: (at >= span["at"]) & (at < span["at"] + span["length"])))
    return joined.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.concat(head, F.array_join(kept, ""))).alias("text"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far the benchmark covers each document."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
