"""Quality filter: fixed text rules, then an isolation forest over the rules' statistics.

The rules reject short texts and texts that mostly repeat themselves.  The
forest judges the rest: documents whose statistics are isolated by few random
splits are unlike the others.  How few is too few is calibrated on all rows with
a known quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table
from sillage.llm.word_arrays import NEWLINE, WHITE, Texts, mix, text_slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8
MIN_WORDS, MAX_REPEAT_PCT = 20, 30
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TREES, TREE_ROWS = 100, 256
SCORE_DIGITS = 4


def _seen_before(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks values that equal another one of the same text."""
    salted = values ^ mix(text.astype(np.uint64))
    order = np.argsort(salted)
    equal = salted[order[1:]] == salted[order[:-1]]
    marks = np.zeros(len(values), bool)
    marks[order[1:][equal]] = True
    marks[order[:-1][equal]] = True
    return marks


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    _, first = np.unique(values ^ mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=n)


def text_statistics(texts: Texts) -> list[np.ndarray]:
    """The columns of STATISTICS for each text."""
    n = len(texts.bounds) - 1
    words = texts.pieces(WHITE, lower=False)
    n_words, text = np.diff(words.bounds), words.text_of()
    code_points = ~WHITE[texts.data] & ((texts.data & 0xC0) != 0x80)
    lines = texts.pieces(NEWLINE, lower=False)
    word_starts = np.concatenate(([0], np.cumsum(np.bincount(words.starts, minlength=len(texts.data)))))
    worded = word_starts[lines.ends] > word_starts[lines.starts]
    line_text = lines.text_of()[worded]
    n_lines = np.bincount(line_text, minlength=n)
    windows = words.windows(REPEAT_WORDS)
    whole = np.flatnonzero(text[: len(windows)] == text[REPEAT_WORDS - 1 :]) if len(windows) else np.zeros(0, int)
    repeated = whole[_seen_before(windows[whole], text[whole])]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return [n_words, texts.count(code_points), texts.count(SYMBOLS),
            n_lines - _distinct(lines.hashes[worded], line_text, n), np.bincount(text[covered], minlength=n)]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        columns = text_statistics(Texts.of(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c.astype(np.int64)) for c in columns)],
                                         ["id", *STATISTICS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Columns id and STATISTICS for every row (id, text); null texts count as empty."""
    return docs.mapInArrow(_statistics, "id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def features(rows: pd.DataFrame) -> np.ndarray:
    """Mean word length and symbols per word; repetition and length have fixed rules of their own."""
    words = rows.n_words.clip(lower=1).to_numpy()
    return np.column_stack([rows.word_chars / words, rows.n_symbols / words])


class IsolationForest:
    """Random binary splits; rows that few splits isolate are anomalies."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.sample, 2)))))
        self.trees = [self._grow(rows[random.choice(len(rows), self.sample, replace=False)], random)
                      for _ in range(trees)]

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node i splits column[i] at cut[i] into nodes 2i + 1 and 2i + 2; a leaf has column -1 and a path length."""
        size = 2 ** (self.depth + 1) - 1
        column, cut, length = np.full(size, -1), np.zeros(size), np.zeros(size)
        open_nodes = [(0, 0, rows)]
        while open_nodes:
            node, depth, part = open_nodes.pop()
            spread = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) > 1 else []
            if depth == self.depth or not len(spread):
                length[node] = depth + self.mean_path(len(part))
                continue
            column[node] = random.choice(spread)
            values = part[:, column[node]]
            cut[node] = random.uniform(values.min(), values.max())
            left = values <= cut[node]
            open_nodes += [(2 * node + 1, depth + 1, part[left]), (2 * node + 2, depth + 1, part[~left])]
        return column, cut, length

    @staticmethod
    def mean_path(n: int) -> float:
        """Mean depth of an unsuccessful search in a binary search tree of n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; near 1 for rows that are isolated at once."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, cut, length in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = column[node] >= 0
                right = rows[every, column[node]] > cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.trees) / max(self.mean_path(self.sample), 1e-9))


def calibrated_limit(counts: pd.DataFrame) -> float:
    """The score above which rejecting makes the fewest mistakes; 1 (reject none) where rejecting does not pay.

    ``counts`` has the number of labelled rows to keep (``good``) and to reject (``bad``) of each ``score``.
    """
    counts = counts.groupby("score", as_index=False)[["good", "bad"]].sum().sort_values("score", ascending=False)
    scores, saved = counts.score.to_numpy(), np.cumsum(counts.bad.to_numpy() - counts.good.to_numpy())
    if not len(scores) or saved.max() <= 0:
        return 1.0
    best = int(np.argmax(saved))
    return float((scores[best + 1] if best + 1 < len(scores) else 0.0) + scores[best]) / 2


def score_counts(score: F.Column, good: F.Column) -> list[F.Column]:
    """Rounded score, and aggregates for ``calibrated_limit``; rounding keeps the groups few, however many the rows."""
    return [F.round(score, SCORE_DIGITS).alias("score"), F.count_if(good).alias("good"), F.count_if(~good).alias("bad")]


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """STATISTICS, base_failed, anomaly score and kept for every row of ``docs`` (doc_id, text).

    Null and empty texts have no words and fail the base rules.  Repeated rows
    are judged alike.  Without labelled rows only the base rules decide.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    judged = stored(rule_statistics(texts).withColumnRenamed("id", "doc_id").withColumn("base_failed", failed), "quality")
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"))
    seen = stored(judged.filter("NOT base_failed").join(known, "doc_id"), "quality")
    # every tree grows on a few rows of its own, as isolation forests do; they are drawn from all labelled rows
    drawn = seen.orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(TREES * TREE_ROWS).toPandas()
    if drawn.empty:
        return judged.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    forest = IsolationForest(features(drawn))

    @F.pandas_udf("double")
    def anomaly(n_words: pd.Series, word_chars: pd.Series, n_symbols: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols})
        return pd.Series(forest.score(features(rows)))

    score = anomaly("n_words", "word_chars", "n_symbols")
    rounded, *counts = score_counts(F.col("anomaly"), F.col("quality") == 1)
    limit = calibrated_limit(seen.select("quality", score.alias("anomaly")).groupBy(rounded).agg(*counts).toPandas())
    return judged.withColumn("anomaly", score).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judged_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "anomaly")
