"""Importance resampling against the same numbers worked out word by word."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sillage.llm.importance_sampling import InternTable, resampled

SCHEMA = "doc_id long, text string"


def runs(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10_000


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_that_of_single_words(spark, longest):
    pick = random.Random(7)
    words = [f"Word{i}" for i in range(300)] + ["É", "naïve", "KelvinK", "x1", "日本"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(60))) for _ in range(300)] + [None, "", "--- \n", "a-b_c`d{e\x7ff"]
    goal = [" ".join(pick.choices(words[:40], k=30)) for _ in range(20)] + [None]
    source, target = (Counter(bucket(r) for t in some for r in runs(t, longest)[1]) for some in (texts, goal))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    expected, entrants = {}, []
    for i, text in enumerate(texts):
        own, parts = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((target[bucket(r)] + 1) * s_all / ((source[bucket(r)] + 1) * t_all))) for r in parts)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(parts), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(own) >= 20:
            entrants.append(i)
    for rank, i in enumerate(sorted(entrants, key=lambda i: (-expected[i][2], i))[:len(entrants) // 10], 1):
        expected[i][3] = rank
    rows = resampled(spark.createDataFrame(list(enumerate(texts)), SCHEMA),
                     spark.createDataFrame([(t,) for t in goal], "text string"), longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == expected


def test_strings_with_one_hash_keep_slots_of_their_own():
    strings = [b"a", b"b", b"a", b"c", b"b", b"a"]
    table = InternTable(strings, np.full(6, 9, np.uint64))
    assert [strings.index(strings[o]) for o in table.owner[table.slots]] == [0, 1, 0, 3, 1, 0]
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
    assert len(InternTable([]).used) == 0


def test_odd_rows_and_empty_tables(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(None, text)] * 10 + [(1, text)] * 10, SCHEMA)
    rows = resampled(docs, docs.limit(0)).collect()
    assert len(rows) == 20 and sorted(r.rank for r in rows if r.rank) == [1, 2]
    assert resampled(docs.limit(0), docs).isEmpty()
