"""Draws the documents that look most like a target collection.

Every word (or run of words) falls into one of some thousand buckets.  A
bucket's gain is the log ratio of its share in the target texts and in the
documents; a document's weight is the sum over its words.  Adding Gumbel noise
and taking the highest sums draws without replacement, with chances in
proportion to the importance weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table
from sillage.llm.word_arrays import NOT_ALNUM, column_slices
from sillage.operators.quintiles import global_position

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PCT = 10
SEED = 2024

#: Upper-case ASCII letters become lower case, other ASCII characters than letters and digits become spaces.
_FOLD = bytes(32 if NOT_ALNUM[c] else c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in UTF-8 with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class InternTable:
    """Distinct byte strings in an open-addressed table, probed for many keys at a time.

    ``slots`` holds each occurrence's slot.  Keys are 64-bit hashes; bytes are
    compared too, so strings with one hash still get slots of their own.
    """

    def __init__(self, strings: list[bytes], keys: np.ndarray | None = None):
        size = 1 << max(4, (2 * len(strings)).bit_length())
        items = np.empty(len(strings), object)
        items[:] = strings
        if keys is None:
            keys = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        self.owner = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        open_ = np.arange(len(strings))
        while len(open_):
            at = self.slots[open_]
            free = self.owner[at] < 0
            self.owner[at[free]] = open_[free]
            held = self.owner[at]
            same = keys[held] == keys[open_]
            same[same] = items[held[same]] == items[open_[same]]
            open_ = open_[~same]
            self.slots[open_] = (self.slots[open_] + 1) & (size - 1)
        self.used = np.flatnonzero(self.owner >= 0)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[self.used] = [zlib.crc32(s) % BUCKETS for s in items[self.owner[self.used]]]


def _features(texts: pa.Array, longest: int) -> tuple[InternTable, np.ndarray, np.ndarray]:
    """The runs of one to ``longest`` words of some texts, the text of each run and the texts' word counts."""
    words = [text_words(t.as_py()) for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    runs, counts = [], np.zeros(len(words), np.int64)
    for i, own in enumerate(words):
        runs += own
        for size in range(2, longest + 1):
            runs += [b" ".join(own[k : k + size]) for k in range(len(own) - size + 1)]
        counts[i] = sum(max(len(own) - size + 1, 0) for size in range(1, longest + 1))
    return InternTable(runs), counts, n_words


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """Runs of words in each bucket, over all rows of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in column_slices(batch.column("text")):
                table, _, _ = _features(part, longest)
                np.add.at(total, table.buckets[table.used], table.counts[table.used])
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resampled(docs: DataFrame, target: DataFrame, longest: int = 1, share_pct: int = SHARE_PCT, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text) against the texts of ``target``.

    ``share_pct`` per cent of the documents with at least MIN_WORDS words are
    drawn and ranked from 1; the others have no rank.  Null and empty texts
    have no features and weight 0.  Repeated rows are weighed and drawn each
    on their own, with equal scores; a missing id draws like an empty one.  An
    empty target favours rare buckets.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in column_slices(batch.column("text")):
                table, n_features, n_words = _features(part, longest)
                gained = np.concatenate(([0], np.cumsum(gains[table.buckets[table.slots]])))
                ends = np.cumsum(n_features)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(part)), pa.array(n_features), pa.array(n_words),
                     pa.array(gained[ends] - gained[ends - n_features])], ["doc_id", "n_features", "n_words", "weight"])
                start += len(part)

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, n_words long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance")
    long_enough = F.col("n_words") >= MIN_WORDS
    placed = global_position(scored.filter(long_enough), [F.desc("score"), F.asc("doc_id")], "place")
    rank = F.when(F.col("place") < F.floor(F.col("_total") * share_pct / 100), F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).union(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that look most like the benchmark texts."""
    return resampled(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
