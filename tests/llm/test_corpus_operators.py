"""The corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookingpulse.llm import (
    decontamination, frames, line_dedup, mixing, ngram_join, page_text, personal_data, quality_rules, sharding,
    token_counts, toxicity)

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * 7 % 400] for i in range(120))
#: Invented texts: copies, near copies, a chain of edits, short, empty, null and very long ones.
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG + " end"), (4, LONG.replace("w7 ", "x ")), (5, LONG[: len(LONG) // 2]),
    (6, "one two"), (7, "ONE  two"), (8, ""), (9, None), (10, "   "), (None, "no id at all here"), (11, "a b " * 4000),
    (11, "the same id once more"), (12, " ".join(reversed(LONG.split()))), (13, "line one of five words\nother\nline one of five words"),
]


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def grams(text, size):
    words = spaced(text)
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def docs(spark):
    # "key" and "row" are names that the operators use inside
    return spark.createDataFrame([(i, t, "en", "s", "x", 1) for i, t in TEXTS],
                                 "doc_id long, text string, lang string, source string, key string, row int")


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_equal_all_pairs(docs, size, percent):
    rows = ngram_join.near_duplicates(docs.select("doc_id", "text", "lang"), size, percent).collect()
    sets = [grams(t, size) for _, t in TEXTS]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    expected, found = defaultdict(list), defaultdict(list)
    for i, (doc, _) in enumerate(TEXTS):
        expected[root[i] if sets[i] else f"alone {i}"].append((str(doc), len(sets[i])))
    for i, r in enumerate(rows):
        found[r["component"] if r["component"] is not None else f"alone {i}"].append((str(r["doc_id"]), r["n_grams"]))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 5, 6, 8, 9, 10, None, 11, 11, 12, 13]))
    assert ngram_join.without_near_duplicates(docs.limit(0)).count() == 0


def test_rows_delivered_again_stay_once(docs):
    kept = ngram_join.without_near_duplicates(docs.union(docs).union(docs.where("doc_id = 1")))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 5, 6, 8, 9, 10, None, 11, 11, 12, 13]))


def test_a_large_family_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 100)
    # invented sets of one family
    tried = frames.stored(spark.range(40).select(F.lit(1).cast("long").alias("root"), F.xxhash64("id").alias("key"), (F.col("id") == 0).alias("settled"),
                                                 F.transform(F.sequence(F.lit(0), F.lit(24)), lambda i: F.xxhash64(i)).alias("grams")))

    def seen(table):
        from pyspark import TaskContext

        return ngram_join.pa.table({"rows": [table.num_rows], "task": [TaskContext.get().partitionId()]})

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a few rows would share a task
    try:
        rows = ngram_join.search_families(tried, seen, "rows long, task long").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) > 50 and len({r["task"] for r in rows}) > 4
    assert max(r["rows"] for r in rows) <= 20


def test_families_in_more_blocks_than_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 20)
    # invented chains of three texts, of which only neighbours are alike
    rows = [(3 * i + j, " ".join(f"f{i}w{k}" for k in range(10 * j, 10 * j + 100))) for i in range(8) for j in range(3)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r["component"]].add(r["doc_id"])
    assert sorted(map(sorted, groups.values())) == [[3 * i, 3 * i + 1, 3 * i + 2] for i in range(8)]


def test_search_by_overlap_equals_scan():
    import numpy as np

    rng = np.random.default_rng(1)
    base = np.arange(60)
    sets = [np.sort(np.unique(np.where(rng.random(60) < share, rng.integers(100, 999, 60), base))) for share in rng.random(80) * 0.4]
    lists = ngram_join.InvertedLists(sets)
    for percent in (50, 80, 85):
        for query in sets:
            scan = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= percent * len(np.union1d(s, query))]
            assert lists.search(query, percent).tolist() == scan


def test_lines_that_repeat_an_earlier_one_go(spark):
    line = " ".join(WORDS[:40])
    docs = spark.createDataFrame([
        (1, f"{line}\nshort line\n{line}"), (2, f"short line\n{line} more"), (3, " ".join(WORDS[20:60])), (4, None), (5, ""),
        (6, line.replace("w20", "other"))], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: (f"{line}\nshort line", 1), 2: ("", 2), 3: (" ".join(WORDS[20:60]), 0), 4: (None, 0), 5: ("", 0), 6: ("", 1)}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80])
def test_repeated_lines_equal_all_pairs(spark, percent):
    import random

    # invented lines over few words, so that many are alike
    rng = random.Random(2)
    lines = [" ".join(rng.choices(WORDS[:12], k=rng.randint(0, 9))) for _ in range(250)]
    lines += [" ".join(rng.choice(WORDS) if rng.random() < 0.1 else w for w in WORDS[:30]) for _ in range(50)]
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 3: i * 3 + 3])) for i in range(100)], "doc_id long, text string")
    expected = []
    for i in range(0, 300, 3):
        own = [set(line.split()) for line in lines[: i + 3]]
        stay = [lines[j] for j in range(i, i + 3) if not own[j] or all(
            100 * len(own[j] & o) < percent * len(own[j] | o) for o in own[:j] if o)]
        expected.append((i // 3, "\n".join(stay)))
    found = line_dedup.without_repeated_lines(docs, percent).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"]) for r in found] == expected


def test_benchmark_passages(spark, docs):
    items = [(1, " ".join(LONG.split()[30:45])), (2, "one two"), (3, None), (3, "!!"), (None, "here"), (4, "b a b a b a b a b a b a")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.shared_passages(docs.select("doc_id", "text"), bench).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i: i + 10]), set()).add(item)
    expected = []
    for doc, text in TEXTS:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i: i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i: i + size])]
        expected.append((str(doc), len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    got = [(str(r["doc_id"]), r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["item_ids"]) for r in rows]
    assert sorted(got) == sorted(expected)
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)


def test_text_counts(docs):
    rows = docs.select("text", quality_rules.text_counts("text").alias("c")).select("text", "c.*").collect()
    for r in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        seen = Counter(tuple(own[i: i + 3]) for i in range(len(own) - 2))
        repeated = {i + j for i in range(len(own) - 2) if seen[tuple(own[i: i + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(repeated))
    assert {r["n_dup_lines"] for r in rows} == {0, 1}


def test_certified_cuts_keep_good_documents(spark):
    # made-up counts: 6,000 good documents of which one has many symbols; a stratum with few labels gets no cut
    columns = {c: F.lit(0) for c in quality_rules.COUNTS} | {"n_words": F.lit(100), "word_chars": F.lit(1000)}
    good = spark.range(6010).withColumns(columns).withColumn("n_symbols", F.when(F.col("id") == 0, 900).otherwise(10))
    good = good.withColumn("lang", F.when(F.col("id") < 6000, "en"))
    cuts = quality_rules.certified_cuts(good, "lang")
    assert 0.01 <= cuts["en"]["symbols"] < 0.9 and cuts[None] == {}
    judged = quality_rules.judge(good, "lang", cuts)
    assert judged.where("not kept").count() == 1


def test_a_few_hundred_labels_prove_a_cut(spark):
    # made-up counts: 250 good documents in each of four languages, and one full of symbols
    columns = {c: F.lit(0) for c in quality_rules.COUNTS} | {"n_words": F.lit(100), "word_chars": F.lit(1000)}
    good = spark.range(1000).withColumns(columns).withColumn("lang", F.concat(F.lit("l"), F.col("id") % 4))
    cuts = quality_rules.certified_cuts(good, "lang")
    bad = good.limit(1).withColumn("n_symbols", F.lit(300))
    assert quality_rules.judge(good, "lang", cuts).where("kept").count() == 1000
    assert [r["failed_rules"] for r in quality_rules.judge(bad, "lang", cuts).collect()] == [["symbols"]]


def test_binomial_tail():
    from math import comb

    for n, p in ((10, 0.3), (200, 0.01)):
        for k in (0, 1, 5, n):
            exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
            assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_long_white_space_keeps_its_tokens():
    ranks = {bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate([b"  ", b"    ", b" a", b"\n\n", b" \n", b"ab", b"  a"])}
    encoding, piece = token_counts.encodings(ranks)
    rng = random.Random(3)
    for _ in range(2000):  # invented texts, mostly white space, some of it not plain
        text = "".join(rng.choices(["a", "ab", "1", "!", "'s", " ", "  ", "\n", "\t", "\x1c", "\u00a0", "\u3000"], k=12))
        assert token_counts.token_ids(text, encoding, piece, 2) == encoding.encode_ordinary(text), repr(text)
    assert len(token_counts.token_ids("a" + " " * 2_000_001 + "a", encoding, piece)) == 500_002


def test_section_tokens_add_up(spark, docs, tmp_path):
    import base64

    tokens = [bytes([i]) for i in range(256)] + [b"on", b"one", b" t", b" tw", b" two", b"w1"]
    path = tmp_path / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate(tokens)))
    ranks = token_counts.read_ranks(str(path))
    rows = docs.select("doc_id", "text", token_counts.line_starts("text").alias("at")).select(
        "text", token_counts.section_tokens("text", "at", ranks, spark).alias("n")).collect()
    for r in rows:
        assert len(r["n"]) == (r["text"] or "").count("\n") + 1
    assert {r["text"]: r["n"] for r in rows}["one two"] == [2]
    assert {r["text"]: r["n"] for r in rows}[None] == [0]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, 1 + i * i % 300) for i in range(2000)] + [(3, "s1", 0), (3, "s1", 0)]
    sized = frames.stored(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    found = mixing.balanced_copies(sized, mixing.weights_in_turn, 1.5).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 2 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.01)


def test_excess_is_shared_by_weight():
    assert mixing.shared_out([10, 100, 100, 0], [3, 1, 2, 5], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3, 0])


def test_mixed_handles_odd_rows(docs):
    found = mixing.mixed(docs)
    assert found.columns == docs.columns and found.count() > 0
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_repeated_rows_are_mixed_by_their_sum(spark):
    # invented sources: "a" has 300 equal rows, "b" many different ones
    rows = [(1, "a", "one two three")] * 300 + [(i, "b", f"word{i} and more") for i in range(2, 602)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for weights in ((1.0, 5.0), (3.0, 3.0)):
        found = Counter(r["source"] for r in mixing.mixed(docs, lambda i: weights[i], total=1.0).collect())
        assert found["a"] == pytest.approx(900 * weights[0] / sum(weights), abs=2)
        assert found["b"] == pytest.approx(900 * weights[1] / sum(weights), abs=2)


def test_shards_are_even_and_slots_gapless(spark):
    # a third of the rows are copies of one text
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))
    rows = sharding.sharded_documents(docs, shards=8).collect()
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(load) == 8 and max(load.values()) < 1.05 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_documents(spark):
    # invented sizes; equal texts stay together
    sized = frames.stored(spark.range(60_000).select(
        "id", (F.pmod(F.xxhash64("id"), F.lit(3000)) + 1).alias("size"), F.xxhash64(F.col("id") % 50_000).alias("key"), F.xxhash64("id", F.lit(1)).alias("tie")))
    before, after = sharding.sharded(sized, 16), sharding.sharded(sized, 17)
    moved = before.select("id", "shard").join(after.select("id", F.col("shard").alias("now")), "id").where("shard <> now").count()
    assert moved < 0.15 * 60_000
    loads = [r["bytes"] for r in after.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 17 and max(loads) < 1.03 * min(loads)


def test_many_addresses_in_one_text(spark):
    # invented addresses; a list that grows by copying would take minutes
    text = " ".join(f"a{i}@b.cd" for i in range(100_000))
    row = personal_data.personal_data(spark.createDataFrame([(text,)], "text string")).select("email").first()
    assert len(row["email"]) == 100_000
    assert [text[s["start"]: s["end"]] for s in (row["email"][0], row["email"][50_000], row["email"][-1])] == ["a0@b.cd", "a50000@b.cd", "a99999@b.cd"]


def test_personal_data(spark):
    # invented addresses and numbers; the card and account numbers are published examples
    texts = ["\U0001F600 a.b@c.d_e@f.g.h, 1.2.3.4.5.6.7.8 +1 (555) 010-9999 call me at 555-010-9999",
             "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "4111 1111 1111 1111 4111 1111 1111 1112", "300.1.1.1 555-010-9999",
             "1" * 20000, None, ""]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    kinds = [k.name for k in personal_data.KINDS]
    found = [[(k, s["start"], s["end"]) for k in kinds for s in r[k] or []] for r in rows]
    assert found == [[("email", 2, 9), ("email", 9, 17), ("ip", 19, 26), ("ip", 27, 34), ("phone", 35, 52), ("local_phone", 64, 76)],
                     [("iban", 0, 27)], [], [], [], [], []]


def test_toxicity_separates_classes(spark):
    # invented insults mark the toxic texts; every label is known here
    rows = [(i, " ".join(WORDS[(i * 31 + j * 7) % 400] for j in range(60)) + (" blorgface snarkweed" if i % 6 == 0 else ""), int(i % 6 == 0))
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = docs.unionByName(spark.createDataFrame([(None, None, 0), (-1, "", 0)], docs.schema)).select(
        "toxic", toxicity.toxicity_score("text", model, spark).alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    silent = toxicity.fit_toxicity(docs.limit(0), docs.select("doc_id", "toxic"))
    assert docs.select(toxicity.toxicity_score("text", silent, spark).alias("s")).where("s >= 0.5").count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">buy</div><article><h1>Title &amp; more</h1><p>First<br>
        part <b>bold<p>Second &eacute;<div class="comments"><p>nice!</p></div></article><footer>&copy; x</footer></body></html>"""
    plain = "<body><div class=intro>Welcome to the site</div><div class=story>story {} told</div></body>"
    rows = [(0, "https://a.example/1", page), (1, None, None), (2, "odd", "")] + [
        (10 + i, f"http://b.example:80/{i}", plain.format(i)) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Title & more\nFirst part bold\nSecond é", 1: "", 2: ""} | {10 + i: f"story {i} told" for i in range(8)}


def test_main_text_of_copies_wrappers_and_teasers(spark):
    # invented sites: one article under many addresses, wrappers with telling class names, teaser cards beside the main text
    copied = "<body><div class=top>Menu</div><p>{}</p></body>"
    wrapped = ("<div class='content has-sidebar'><article><header class='entry-header'><h1>Head</h1></header><p>Body</p></article></div>")
    teasers = "<body><div class=top>Menu</div><div class=story>a long story {0} told at length</div><article>see {0}</article></body>"
    rows = [(i, f"http://copies.example/{i}", copied.format("same" if i < 90 else f"own {i}")) for i in range(100)]
    rows += [(100, "http://wrapped.example/", wrapped)] + [(200 + i, f"http://teasers.example/{i}", teasers.format(i)) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[0], found[95], found[100]] == ["same", "own 95", "Head\nBody"]
    assert all("a long story" in found[200 + i] and "Menu" not in found[200 + i] for i in range(8))


def shuffle_files(spark):
    """Names of the shuffle files that the session holds on its disks."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


@pytest.mark.parametrize("keep", [frames.stored, lambda rows: frames.written(rows, "rows")])
def test_stored_rows_leave_no_shuffle_files(spark, keep):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows, before, set_before = spark.range(1000).repartition(3, "id"), shuffle_files(spark), spark.conf.get(setting)
    kept = keep(rows)
    for _ in range(100):  # files are deleted in the background
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(setting) == set_before
    assert sorted(r.id for r in kept.collect()) == sorted(r.id for r in rows.collect()) == list(range(1000))


def test_bitmaps_tell_long_lines_apart(spark):
    # made-up lines of 110 words that have only the first word in common
    rows = [(i, i, " ".join(["common", *[f"w{i}x{j}" for j in range(109)]])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, row long, text string")
    classes = spark.sparkContext.broadcast(np.zeros(1 << line_dedup.COUNT_BITS, dtype=np.uint64))
    lines = line_dedup._sketched(docs, classes, 80).withColumn("at", F.lit(0)).localCheckpoint()
    pairs = lines.alias("q").join(lines.alias("m"), F.col("q.doc_id") < F.col("m.doc_id"))
    assert pairs.count() == 190
    assert pairs.where(line_dedup._may_match(80)).count() < 190 / 4


def test_only_compared_lines_are_split_into_words_again():
    texts = pa.array(["one\n\nthree words here", None, "", "four\nfive"])
    row = np.array([5 << 40, 6 << 40, 7 << 40, 8 << 40])
    spots = np.zeros(1 << 13, dtype=np.uint8)
    spots[0] = 0b110  # lines 1 and 2 of any text, as the rows differ in high bits only
    assert line_dedup._wanted_lines(texts, row, spots).to_pylist() == ["", "three words here", "five"]
