import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import decontamination, packing, secret_scan, toxicity, url_filter, warc

DOCS = "doc_id long, text string, words string, spans int"
LETTERS = {i: i + 32 for i in range(65, 91)}


def brute_hits(text, items):
    """Words and hit words of a text, and the items found, by comparing every window."""
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words, hit, found = find((text or "").translate(LETTERS)), set(), set()
    for item, passage in items:
        own = find((passage or "").translate(LETTERS))
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), len(found)


def test_decontamination_against_every_window(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (2, "Short Élan item"), (3, None), (4, ""), (5, passage.upper())]
    rows = [(1, "x, " + passage.upper() + " y"), (2, "a short-Élan ITEM b"), (3, "a short élan item"), (4, None), (5, ""),
            (6, " ".join(f"w{i}" for i in range(12))), (7, passage + " " + "z " * 600), (8, passage + ". " + passage)]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    for doc_id, text in rows:
        n_words, n_hit, n_items = brute_hits(text, items)
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, n_items), doc_id
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7}
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut[1] == "x, y" and cut[2] == "a b" and cut[3] == rows[2][1] and cut[4] is None
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_clean_text_under_the_id_of_a_contaminated_one_stays(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), (1, "a clean text"), (None, passage), (None, "clean too"), (2, None)]
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_secret_scan_against_regular_expressions():
    # invented keys and passwords, put together at random
    rules = {"assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                                   re.I | re.A), 6),
             "access": (re.compile("AKIA([A-Z0-9]+)"), 16), "hex": (re.compile("([0-9a-f]+)"), 24)}
    scanner = secret_scan.SecretScanner()
    rng = random.Random(2)
    parts = ["password", "token", "secret", "api_key", "APIKEY", " ", ":", "=", "'", "é", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeef", "x", "\n", "ſecret", "12345"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        expected = sorted((m.start(), k, kind, m.end()) for k, (kind, (rule, least)) in enumerate(rules.items())
                          for m in rule.finditer(text) if len(m[1]) >= least)
        got = [s for s in scanner.scan(text) if s[0] in rules]
        assert got == [(kind, start, end) for start, _, kind, end in expected], text
    assert secret_scan.redact("a token=abcdef b", scanner.scan("a token=abcdef b")) == "a [assign] b"


def test_secret_scan_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 1), (2, "", "", 1), (None, "token: abcdefg", "", 1)], DOCS)
    got = {r.doc_id: r.found for r in secret_scan.scan_secrets(docs).collect()}
    assert got[1] == [] and got[2] == [] and [tuple(s) for s in got[None]] == [("assign", 0, 14)]


def test_cut_lengths_fill_their_class():
    for length in range(1, 9000, 7):
        pieces = packing.cut_lengths(length)
        assert sum(pieces) == length
        for piece in pieces:
            i = packing.size_class(piece)
            assert piece * i <= 4096 and (i == packing.CLASSES or piece >= (1 - packing.SLACK) * (4096 // i) - 1)


def test_packing_round_trip(spark):
    rng = random.Random(4)
    texts = [" ".join(["word"] * rng.choice([1, 30, 700, 3000])) for _ in range(200)] + ["", None, "x " * 20_000]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)] + [(5, texts[5], "", 0)], DOCS).repartition(3)
    one_each = lambda: lambda text: np.arange(3, 3 + len(text.split()), dtype="<u4").tobytes()
    rows = packing.pack(docs, one_each).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*range(3, 3 + len((text or "").split())), packing.END_ID], "<u4")
        own = rows[rows["doc_id"] == i].drop_duplicates("start").sort_values("start")
        assert own["length"].sum() == len(ids) and (own["doc_tokens"] == len(ids)).all()
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert crc == zlib.crc32(ids[start:start + length].tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 4096
    assert rows["length"].sum() > 0.95 * 4096 * rows["sequence_id"].nunique()
    assert packing.pack(docs.limit(0), one_each).count() == 0


def test_pieces_left_by_many_workers_meet_in_steps(spark, monkeypatch):
    monkeypatch.setattr(packing, "WORKERS_PER_GROUP", 3)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(id % 90 as int))").alias("text"))
    one_each = lambda: lambda text: np.arange(3, 3 + len(text.split()), dtype="<u4").tobytes()
    rows = packing.pack(docs.repartition(20), one_each).toPandas()
    assert rows.groupby("doc_id")["length"].sum().tolist() == [k % 90 + 1 for k in range(400)]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 4096
    assert rows["sequence_id"].nunique() <= rows["length"].sum() // 4096 + 2


def test_word_ids_equal_the_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    own, full, rng = packing.WordIds(path), Tokenizer.from_file(path), random.Random(5)
    parts = ["The", "É", "ß", "'s", "n't", ".", "***", "<|endoftext|>", " ", "\n", "\t", "é", "é", "İ", "42", "½", "漢字",
             " ", "_", "µ", "×", "\\", "́"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert np.frombuffer(own(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, text


def test_archives_round_trip(spark):
    page = "<p>" + "same " * 40
    rows = [(3, "http://a", page), (2, "http://b\nX: y", page), (9, None, page), (4, "http://c", "tiny"), (5, "http://d", "tiny"),
            (6, "http://e", None), (7, "http://f", "é\r\n\r\nWARC/1.1\r\n" * 50), (None, "http://g", page)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, archive int").repartition(2)
    archives, folder = warc.archive_pages(pages)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(archives, folder).collect()}
    size = len(page)
    assert got == {"3": (size, "revisit", "2"), "2": (size, "response", None), "9": (size, "revisit", "2"),
                   "4": (4, "response", None), "5": (4, "response", None), "6": (0, "response", None),
                   "7": (len(rows[6][2].encode()), "response", None), None: (size, "revisit", "2")}
    archives, folder = warc.archive_pages(pages.limit(0))
    assert warc.read_archives(archives, folder).count() == 0


def test_url_lists_apply_at_fetch_time(spark):
    day = lambda n: f"2024-01-{n:02d} 00:00:00"
    entries = spark.createDataFrame(
        [("bad", False, "spam.org", True, day(5)), ("bad", False, "spam.org", False, day(10)), ("bad", False, "spam.org", True, day(20)),
         ("good", True, "ok.spam.org", True, day(1)), ("bad", False, "news.net/ads", True, day(1)), ("bad", False, None, True, day(1))],
        "list string, allows boolean, pattern string, added boolean, at string").withColumn("listed_at", F.col("at").cast("timestamp"))
    pages = [(1, "http://www.SPAM.org/x", 4, False), (2, "http://spam.org", 5, True), (3, "https://u@spam.org:80/?q", 10, False),
             (4, "http://spam.org/", 25, True), (5, "http://ok.spam.org/", 25, False), (6, "http://news.net/ads/1", 3, True),
             (7, "http://news.net/adsense", 3, False), (8, None, 3, False), (9, "not an address", 3, False), (10, "http://notspam.org", 25, False)]
    captures = spark.createDataFrame([(i, u, day(d), "own") for i, u, d, _ in pages], "page_id long, url string, at string, host string")
    got = url_filter.filter_captures(captures.withColumn("fetched_at", F.col("at").cast("timestamp")), entries).collect()
    assert {r.page_id: r.blocked for r in got} == {i: blocked for i, _, _, blocked in pages}


def test_fuzzy_lexicon_agrees_with_edit_distance():
    def distance(a, b):
        row = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    terms = ["scum", "idiot", "disgusting", "moron"]
    lexicon, rng = toxicity.FuzzyLexicon(dict.fromkeys([*terms, "verm*"], 1.0)), random.Random(6)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "i", "oo"])
            word = word or ["a"]
        word = "".join(word)
        near = any(distance(word, t) <= lexicon.edits(len(t)) for t in terms)
        assert (lexicon.match(word) is not None) == near, word
    assert lexicon.match("vermin") == "verm*" and lexicon.match("verm") is None


def test_misspelled_words_under_a_beginning():
    lexicon = toxicity.FuzzyLexicon({"stupi*": 1.0, "verm*": 1.0, "vermin": 1.0})
    # misspellings made up for the test
    assert {lexicon.match(w) for w in ("stupid", "stpid", "stuipd", "stuppidest")} == {"stupi*"}
    assert {lexicon.match(w) for w in ("vermin", "vrmin", "vermn")} == {"verm*"}
    assert {lexicon.match(w) for w in ("stupor", "stupi", "stop", "verb", "vrm")} == {None}


def test_digits_and_signs_inside_words():
    lexicon = toxicity.FuzzyLexicon({"idiot": 1.0, "stupi*": 1.0, "stupid": 1.0, "disgusting": 1.0, "pest*": 1.0})
    one = toxicity.match_features("idiot", lexicon)
    # disguised spellings made up for the test
    for text in ("id1ot", "(ID1OT!)", "you st*pid.You", "st_pid", "stup1dest", "d1sgust!ng", "idi-ot", "an idiot.You"):
        assert toxicity.match_features(text, lexicon) == one, text
    for text in ("i.d", "id 1 ot", "pest.The", "and/or", "it's 1st", "", "x1"):
        assert toxicity.match_features(text, lexicon) == (0.0, 0.0, 0.0), text


def test_covered_words_stay_in_the_lexicon(spark):
    # abuse made up for the test
    rng = random.Random(8)
    rows = [(k, " ".join([*("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)),
                          rng.choice(["moronic", "morons"]) if k % 2 else "friend"]), k % 2) for k in range(200)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "id long, text string, toxic int").select("text", "toxic"))
    lexicon = toxicity.FuzzyLexicon(terms)
    assert any(t.endswith("*") for t in terms) and {"moronic", "morons"} <= set(terms)
    assert lexicon.match("mronic") == lexicon.match("moronic") is not None


def test_quoted_abuse_weighs_less():
    lexicon = toxicity.FuzzyLexicon({"idiot": 1.0})
    plain, quoted = (toxicity.match_features(t, lexicon) for t in ("you are an idiot today", 'he was an "idiot" today, "ok"'))
    assert quoted[0] < plain[0] and toxicity.match_features(None, lexicon) == (0.0, 0.0, 0.0)


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.97
    rank = rows["score"].rank()
    ones, zeros = (rows["toxic"] == 1).sum(), (rows["toxic"] == 0).sum()
    assert (rank[rows["toxic"] == 1].sum() - ones * (ones + 1) / 2) / (ones * zeros) > 0.94


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (3, "some words", "", 0)], DOCS)
    model = toxicity.train(docs, spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int"))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
