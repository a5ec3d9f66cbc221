import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import exact_dedup, line_dedup, sharding, simhash
from riskframe.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, shard int, rejected_id long"
LONG = "one two three four five six seven eight nine ten eleven " * 4000
# made-up rows: nulls, empty texts, copies, an id twice, a row without id, a very long text
ROWS = [(1, "a b c", "x", 1, 1), (2, None, None, None, None), (3, "", "x", 1, 1), (4, "a b c", "x", 1, 1),
        (4, "a b c", "x", 1, 1), (None, "no id", "x", 1, 1), (6, LONG, "x", 1, 1), (7, "A b c", "x", 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_groups(docs):
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1, sha("a b c")] == (4, 3, False)
    assert got[4, sha("a b c")] == (4, 3, True)
    assert got[2, sha("")] == (3, 2, False)
    assert got[3, sha("")] == (3, 2, True)
    assert got[None, sha("no id")] == (None, 1, True)
    assert got[7, sha("A b c")] == (7, 1, True)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "4", "6", "7", "None"]


def test_filter_has_every_repeated_hash(spark):
    rows = spark.range(20_000).select(F.xxhash64(F.when(F.col("id") < 500, F.col("id") % 250).otherwise(F.col("id"))).alias("h"))
    maybe = rows.where(exact_dedup.possibly_repeated(spark, rows)("h")).count()
    assert 500 <= maybe < 700


def test_gray_index_finds_all_near_codes():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 200, dtype=np.uint64)
    flips = [codes ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) for _ in range(3)]
    codes = np.unique(np.concatenate([codes, *flips]))
    query, code = simhash.GrayIndex(codes).search(codes, 3)
    expected = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3)
    assert sorted(zip(query.tolist(), code.tolist())) == sorted(map(tuple, expected.tolist()))


def test_crowded_bucket_loses_no_link(spark, monkeypatch):
    # a chain in which each code differs from the next in three bits, and from all others in more
    monkeypatch.setattr(simhash, "PART_ROWS", 4)
    codes = [0]
    for k in range(20):
        codes.append(codes[-1] ^ (7 << (3 * k)))
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "fp long")
    roots = connected_components(simhash.fingerprint_links(table)).collect()
    assert len(roots) == 20 and len({r.root for r in roots}) == 1


def test_near_duplicate_groups_against_all_pairs(spark):
    base = [" ".join(f"w{(i * k) % 97}" for i in range(300)) for k in range(1, 9)]
    texts = base + [t + " end" for t in base] + ["", None, "  ", "two words"]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [simhash.fingerprint(t) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(100 - i for i, own in enumerate(group) if own == g) for g in group}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {100 - i: (format(p, "016x"), smallest[group[i]]) for i, p in enumerate(prints)}


def test_near_duplicates_keep_columns_and_rows_without_id(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "6", "None"]


def test_patience_aligns_unique_lines_and_their_neighbours():
    assert line_dedup.patience_pairs([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 1), (1, 2), (2, 3), (4, 4)]
    assert line_dedup.patience_pairs([5, 5, 1, 5], [5, 1, 5, 5]) == [(0, 0), (2, 1), (3, 3)]
    assert line_dedup.patience_pairs([], [1]) == []


def test_shared_passage_goes_from_the_later_document(spark):
    passage = "a passage of quite a few words here\nand a second line of it with more words"
    rows = [(1, f"first\n{passage}\nend"), (2, f"{passage}\nown line"), (3, "first\nshort"), (4, None), (5, ""), (6, "own")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1]
    assert (got[2].text, got[2].n_deleted) == ("own line", 2)
    assert got[3].text == "first\nshort"
    assert got[4].text is None and got[5].text == "" and got[6].n_deleted == 0


def test_doubled_and_swapped_passages_go_too():
    # every line has five words; 1 2 and 3 4 are passages
    assert line_dedup.shared_blocks([1, 2, 8, 1, 2], [7, 1, 2], [5] * 5, 10) == [0, 1, 3, 4]
    assert line_dedup.shared_blocks([1, 2, 8], [1, 2, 7, 1, 2, 6], [5] * 3, 10) == [0, 1]
    assert line_dedup.shared_blocks([3, 4, 8, 1, 2], [1, 2, 7, 3, 4], [5] * 5, 10) == [0, 1, 3, 4]


def test_every_long_block_of_an_earlier_document_goes(spark):
    rng = random.Random(4)
    lines = ["", "one", "two words", "now three words", "a line of six words here", "x " * 11]
    size = {line: len(line.split()) for line in lines}
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    # the last two share a passage whose lines stand singly in the two before them
    texts += [["p " * 6, "own"], ["other", "q " * 6], ["p " * 6, "q " * 6], ["p " * 6, "q " * 6, "end"]]
    size |= {line: len(line.split()) for text in texts for line in text}
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: set(r.lines) for r in line_dedup.repeated_lines(docs).collect()}
    assert got[63] == {0, 1}
    for k, text in enumerate(texts):
        want = set()
        for i, j in itertools.combinations(range(len(text) + 1), 2):
            block = text[i:j]
            if sum(size[x] for x in block) >= 10 and any(
                    t[a:a + j - i] == block for t in texts[:k] for a in range(len(t))):
                want.update(range(i, j))
        assert {x for x in got.get(k, ()) if text[x]} == {x for x in want if text[x]}, k


def test_shards_are_even_and_slots_gapless(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 50 as int))").alias("text"))
    rows = sharding.balanced_shards(many, shards=8, rows_per_task=100).toPandas()
    size = rows["text"].str.len() + 1
    by_shard = size.groupby(rows["shard"]).sum()
    assert len(by_shard) == 8 and by_shard.max() <= 1.02 * by_shard.min()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    small = sharding.balanced_shards(docs)
    assert small.count() == len(ROWS) and sorted(small.columns) == sorted([*docs.columns, "slot"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.exact_groups, exact_dedup.drop_exact_copies, simhash.near_duplicate_groups,
                simhash.drop_near_duplicates, line_dedup.drop_repeated_lines, sharding.balanced_shards):
        assert job(none).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    # made-up rows: id 5 stands on a near copy and on a text of its own
    near = " ".join(f"w{k}" for k in range(300))
    rows = [(1, near), (5, near + " end"), (5, "quite another text of its own"), (6, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]
