"""The language model against the same probabilities worked out one token at a time."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillage.llm.katz_model import SMALL_COUNTS, _distinct, text_scores

WORDS = [f"w{i}" for i in range(400)]


def tokens(text):
    """Words between the six ASCII white-space characters, then one end."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + ["</s>"]


def lowered_counts(counts):
    """Good-Turing discounted counts, or counts less a half where the counts of counts do not allow them."""
    n = Counter(counts.values())
    if all(n[r] for r in range(1, SMALL_COUNTS + 2)):
        rest = (SMALL_COUNTS + 1) * n[SMALL_COUNTS + 1] / n[1]
        kept = {r: ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) for r in range(1, SMALL_COUNTS + 1)} if rest < 1 else {0: 0}
        if all(0 < d < 1 for d in kept.values()):
            return {k: c * kept.get(c, 1) for k, c in counts.items()}
    return {k: c - 0.5 for k, c in counts.items()}


class Model:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            self.words.update(tokens(text))
            self.pairs.update(zip(["</s>", *tokens(text)], tokens(text)))
        self.total = sum(self.words.values())
        self.alone = {w: c / (self.total + 1) for w, c in lowered_counts(self.words).items()}
        self.unknown = 1 - sum(self.alone.values())
        self.after = defaultdict(dict)
        for (v, w), c in lowered_counts(self.pairs).items():
            self.after[v][w] = c / (self.words[v] + 1)

    def probability(self, v, w):
        if v not in self.after:
            return self.alone.get(w, self.unknown)
        if w in self.after[v]:
            return self.after[v][w]
        left = (1 - sum(self.after[v].values())) / (1 - sum(self.alone[x] for x in self.after[v]))
        return left * self.alone.get(w, self.unknown)

    def score(self, text):
        return sum(math.log10(self.probability(v, w)) for v, w in zip(["</s>", *tokens(text)], tokens(text)))

    def base_score(self, text):
        return sum(math.log10((self.words[w] + 1) / (self.total + len(self.words) + 1)) for w in tokens(text))


def made_up_texts(seed, n):
    pick = random.Random(seed)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    return [" ".join(pick.choices(WORDS, weights, k=pick.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("n", [3, 400])
def test_scores_equal_those_of_single_tokens(spark, n, monkeypatch):
    monkeypatch.setattr("sillage.llm.katz_model.BLOCK_BYTES", 10_000)
    monkeypatch.setattr("sillage.llm.katz_model.PART_BYTES", 20_000)
    texts = made_up_texts(n, n) + [None, "", " \n ", "W1\tw2  never-seen w1 É é", " ".join(made_up_texts(5, 300))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("mine"))
    model = Model([t for i, t in enumerate(texts) if i % 3])
    after = model.after["</s>"]
    assert math.isclose(sum(model.probability("</s>", w) for w in model.words) + model.probability("</s>", "?"), 1) and after
    rows = text_scores(table, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.train_tokens) == (r.doc_id % 3 == 0, model.total)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in model.words for w in own))
        assert r.base_score == pytest.approx(model.base_score(texts[r.doc_id]))
        assert r.score == pytest.approx(model.score(texts[r.doc_id])), texts[r.doc_id]


def test_repeated_rows_missing_ids_and_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    rows = text_scores(table, F.lit(True)).collect()
    assert len(rows) == 4 and len({r.score for r in rows if r.n_tokens == 3}) == 1 and rows[0].train_tokens == 10
    assert {(r.score, r.n_known) for r in text_scores(table, F.col("doc_id") > 5).collect()} == {(0.0, 0)}
    assert text_scores(table.limit(0), F.lit(True)).isEmpty()


def test_distinct_words_take_little_memory_beside_the_tokens():
    values = np.random.default_rng(1).integers(0, 200_000, 1_000_000).astype(np.uint64)
    tracemalloc.start()
    distinct, place = _distinct(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * len(values)
    assert (np.diff(distinct) > 0).all() and (distinct[place] == values).all()
