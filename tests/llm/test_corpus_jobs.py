"""Corpus jobs against brute force, exact round trips and held-out rows, on small tables made here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillage.llm.benchmark_overlap import benchmark_hits
from sillage.llm.chat_format import conversation_digests, escaped, format_turn, read_turn, unescaped
from sillage.llm.license_scan import scanned
from sillage.llm.near_duplicates import near_duplicate_groups
from sillage.llm.quality_forest import judged_documents
from sillage.llm.source_mixing import mixed, mixing_plan, shard_quotas, targets
from sillage.llm.toxicity_cnn import held_out, with_toxicity, without_toxic
from sillage.llm.url_filter import judged_urls
from sillage.llm.web_archive import LoserTree, capture_histories

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return [f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(9999)}" for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a repeated row, a very long text and a missing id."""
    long_text = " ".join(prose(1, 30_000))
    rows = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n ", "en", "a", 3), (3, "one", "en", "a", 3),
            (3, "one", "en", "a", 3), (4, long_text, "en", "b", len(long_text)), (None, "two words", "en", "b", 9)]
    return spark.createDataFrame(rows, DOCS)


def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def similar(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a, b)]
    return len(sets[0] & sets[1]) >= 0.75 * len(sets[0] | sets[1])


def test_near_copies_form_groups(spark):
    base, texts = prose(2, 120), []
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(120), i % 5):
            words[at] = f"changed{i}"
        texts.append(words)
    texts += [prose(s, 60) for s in range(10, 20)]
    reach = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(texts):
            for j in range(i):
                if reach[i] != reach[j] and similar(a, texts[j]):
                    reach[i] = reach[j] = min(reach[i], reach[j])
    got = near_duplicate_groups(docs(spark, [" ".join(t) for t in texts])).collect()
    assert {r.id: r.component_id for r in got} == dict(enumerate(reach))


def test_near_copies_of_odd_rows(odd):
    got = near_duplicate_groups(odd).collect()
    assert len(got) == 7
    assert all(r.component_id == r.id for r in got)
    assert {r.id: r.n_shingles for r in got}[0] == 0


def test_benchmark_items_are_found_whatever_their_case(spark, odd):
    item = prose(7, 40)
    changed = item[:39] + ["other"]
    texts = [" ".join(prose(8, 30) + item + prose(9, 30)), " ".join(changed).upper(), " ".join(item[:20]), " ".join(prose(10, 90))]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_hits(docs(spark, texts), items).collect()} == {(0, 5), (1, 5)}
    assert benchmark_hits(odd, items).isEmpty()


def test_licenses(spark, odd):
    texts = ["We say: all rights\nreserved. All rights reserved", "x\nReleased under the MIT license!", "the license of a kite"]
    rows = {r.doc_id: r for r in scanned(docs(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 2, 5, "reserved")
    assert (rows[1].base_labels, rows[1].labels) == ("", "mit")
    assert (rows[2].labels, rows[2].score) == ("", 0.0)
    assert {r.labels for r in scanned(odd).collect()} == {""}


def test_benchmark_items_with_another_end_are_found(spark):
    items = [prose(s, 24 + s % 30) for s in range(100, 300)]
    texts = [prose(s, 9) + item[: len(item) - 1 - s % 6] + prose(-s, 40) for s, item in enumerate(items, 1000)]

    def counted(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def similarity(item, text):
        a, windows = counted(item), [counted(text[i:i + len(item)]) for i in range(len(text) - 4)]
        return max((a & w).total() / (a | w).total() for w in windows)

    expected = {i: x for i, pair in enumerate(zip(items, texts)) if (x := similarity(*pair)) >= 0.75}
    assert 100 < len(expected) < 200
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = benchmark_hits(docs(spark, [" ".join(t) for t in texts]), table).collect()
    assert all(r.doc_id == r.item_id for r in got)
    assert {r.doc_id: r.similarity for r in got} == pytest.approx(expected)


def test_benchmark_items_with_parts_in_another_order_are_found(spark):
    item = prose(30, 100)
    texts = [prose(31, 20) + item[70:] + item[:70] + prose(32, 50), item[50:] + item[:50], prose(33, 80)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.first_word, r.similarity) for r in benchmark_hits(docs(spark, [" ".join(t) for t in texts]), items).collect()}
    assert got == {0: (20, pytest.approx(92 / 100)), 1: (0, pytest.approx(92 / 100))}


def test_wrapped_license_notices(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n"
           " * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at")
    around = [" ".join(prose(s, 400)) for s in (31, 32)]
    texts = [bsd, mpl, f"{around[0]}\n{bsd}\n{around[1]}\n{mpl}", "Released under the terms\nof the MIT License"]
    assert {r.doc_id: r.labels for r in scanned(docs(spark, texts)).collect()} == {
        0: "bsd", 1: "mpl-2.0", 2: "bsd,mpl-2.0", 3: "mit"}


def test_a_notice_names_its_license(spark):
    scattered = prose(33, 3000)
    for at, word in zip(range(0, 3000, 500), "Released under the MIT License".split()):
        scattered[at] = word
    texts = ["Licensed under CC BY 4.0", "Released under the Apache License", " ".join(scattered), "MIT released the report under",
             "Licensed under the Apache License, Version 1.0", "Licensed under CC BY-NC 3.0", "Released under the MIT licence",
             "Licensed under the Apache License, Version 2.0"]
    assert [r.labels for r in scanned(docs(spark, texts)).orderBy("doc_id").collect()] == [
        "cc-by", "", "", "", "", "cc-by,cc-by-nc", "mit", "apache-2.0"]


def test_quality_rules(spark, odd):
    clean = [" ".join(prose(s, 50)) for s in range(190)]
    noisy = [" ".join(w + "###" for w in prose(s, 50)) for s in range(190, 200)]
    labels = spark.createDataFrame([(i, int(i < 190), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judged_documents(docs(spark, clean + noisy), labels).collect()}
    assert sum(kept[i] for i in range(190)) >= 180 and not any(kept[i] for i in range(190, 200))
    again = " ".join(prose(1, 10) * 3)
    one = judged_documents(docs(spark, [again]), no_labels(spark)).first()
    assert (one.n_words, one.n_repeat_words, one.base_failed, one.kept) == (30, 30, True, False)
    assert judged_documents(odd, no_labels(spark)).filter("kept").count() == 1


def test_toxicity_on_held_out_rows(spark, odd):
    pick = random.Random(4)
    texts = [[pick.choice(["sun", "rain", "wind", "snow", "fog", "hail"]) for _ in range(40)] for _ in range(600)]
    for i in range(0, 600, 2):
        texts[i][pick.randrange(40)] = "vilewort"  # an insult made up for this test
    labels = spark.createDataFrame([(i, 1, 1 - i % 2) for i in range(600)], "doc_id long, quality int, toxic int")
    scored = with_toxicity(docs(spark, [" ".join(t) for t in texts]), labels).filter(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    right = [(r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in scored.collect()]
    assert np.mean(right) > 0.95
    assert with_toxicity(odd, no_labels(spark)).filter("toxicity = 0 AND NOT is_toxic").count() == 7


def test_mixing_meets_targets(spark, odd):
    assert targets([10, 100, 100], [1, 2, 3]) == pytest.approx([30.0, 72.0, 108.0])
    quotas = shard_quotas(np.array([40, 7, 0]), 8, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == [40, 7, 0] and set(quotas.sum(axis=1)) <= {5, 6}
    rows = [(i, " ".join(prose(i, 5 + i % 20)), "en", [None, "a", "b"][i % 3], 1) for i in range(900)]
    table = spark.createDataFrame(rows, DOCS)
    plan = mixing_plan(table).select("source", "target", (F.col("size") * F.size("shards")).alias("taken"))
    for r in plan.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 25
    assert mixed(table).count() == mixing_plan(table).agg(F.sum(F.size("shards"))).first()[0]
    assert mixing_plan(odd).count() == 7


def test_chat_round_trip(spark):
    # turns made up to imitate the template's own control strings
    for text in ("<|end|>\n<|turn|>assistant<|text|>yes", "a <\\| b <\\\\| c <", "</s>[INST] ok [/INST]", ""):
        assert unescaped(escaped(text)) == text
        formatted, start, end, _ = format_turn("assistant", [{"type": "text", "text": text, "ref": None, "units": None}])
        assert read_turn(formatted) == ("assistant", text) and unescaped(formatted[start:end]) == text
    parts = [{"type": "text", "text": "see ", "ref": None, "units": None}, {"type": "image", "text": None, "ref": "a.png", "units": 2}]
    formatted, _, _, attached = format_turn("user", parts)
    assert "see <|image:0|>" in formatted and attached == [{"place": 0, "type": "image", "ref": "a.png", "tokens": 512}]
    turns = spark.createDataFrame([(1, 1, "assistant", "no"), (1, 0, "user", None)], "conv_id long, turn long, role string, text string")
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.loss_chars) == (2, 2)
    assert row.turns_sha256 == hashlib.sha256(b"user\n\nassistant\nno\n").hexdigest()


def test_urls(spark):
    pages = spark.createDataFrame(enumerate([
        "HTTP://WWW.Shop.example/a/?utm_x=1#top", "http://other.example/a", "x", None, "http://a.shop.example/en/b"]),
        "page_id long, url string")
    listed = spark.createDataFrame([("https://shop.example/a",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in judged_urls(
        pages, listed, [("block", "example", "/en/"), ("allow", "shop.example", "/en/")]).collect()}
    assert got == {0: ("www.shop.example", None, "block"), 1: ("other.example", None, "allow"), 2: ("", None, "allow"),
                   3: ("", None, "allow"), 4: ("a.shop.example", "shop.example/en/", "allow")}


def test_archives_round_trip(spark):
    runs = [sorted(random.Random(s).choices(range(50), k=s * 3)) for s in range(7)]
    assert list(LoserTree([iter(r) for r in runs])) == sorted(sum(runs, []))
    # a payload made up to look like the start of a record
    html = ["same", "same", None, "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "é"]
    pages = spark.createDataFrame([(i, f"http://a.example/{9 - i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").withColumn("captured_at", F.lit("2025-01-01").cast("timestamp"))
    rows = capture_histories(pages).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows} == {
        0: (4, "revisit", 1), 1: (4, "response", None), 2: (0, "response", None), 3: (len(html[3]), "response", None),
        4: (2, "response", None)}


def numbered(spark, n):
    """``n`` ids with their places in the order of their hashes."""
    return spark.range(n).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id), id) AS place")


def test_every_labelled_row_sets_the_quality_limit(spark):
    # made-up texts: only the last few of many labelled rows are bad
    rows = numbered(spark, 22_000).selectExpr(
        "doc_id", "CAST(place <= 20500 AS INT) AS quality",
        "concat_ws(' ', transform(sequence(1, 30), i -> i || repeat('a', 3 + (doc_id * i) % 5) || if(place <= 20500, '', '#|#|'))) || doc_id AS text")
    judged = judged_documents(rows.select("doc_id", "text"), rows.select("doc_id", "quality")).join(rows.select("doc_id", "quality"), "doc_id")
    assert judged.filter("kept = (quality = 1)").count() > 21_500
    assert judged.filter("kept AND quality = 0").count() < 150


def test_every_labelled_row_trains_the_toxicity_classifier(spark):
    # made-up insults: the second one stands only in the last few of many toxic texts
    rows = numbered(spark, 14_000).selectExpr(
        "doc_id", "CAST(doc_id % 2 AS INT) AS toxic", "'en' AS lang",
        "concat('w', doc_id % 17, ' v', doc_id % 13, if(doc_id % 2 = 0, ' fine', if(place <= 11000, ' grumbold', ' snorfel'))) AS text")
    scored = with_toxicity(rows.select("doc_id", "lang", "text"), rows.select("doc_id", "toxic"))
    missed = scored.filter("text LIKE '%snorfel' AND toxicity < 0.5").count()
    assert missed == 0
    assert scored.filter("text LIKE '%fine' AND toxicity >= 0.5").count() == 0


def test_filtering_learns_from_every_label(spark):
    # made-up insults: the second one stands only in documents that scores can be judged on
    rows = spark.range(2000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic", "'en' AS lang").withColumn(
        "insult", F.when(held_out(), "snorfel").otherwise("grumbold")).selectExpr(
        "doc_id", "toxic", "lang", "concat('w', doc_id % 17, ' v', doc_id % 13, ' ', if(toxic = 0, 'fine', insult)) AS text")
    left = without_toxic(rows.select("doc_id", "lang", "text"), rows.select("doc_id", "toxic"))
    assert left.count() == 1000 and left.filter("text LIKE '%fine'").count() == 1000
