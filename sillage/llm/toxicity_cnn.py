"""Toxicity by a small convolutional text classifier, trained here on all labelled documents.

Words are hashed to embeddings, filters of one, two and three words slide over
the whole text, and each filter's strongest answer anywhere in it (max
pooling) goes into a logistic output.  An insult thus counts wherever it
stands, however long the text is.

A filter of several words is a sum of one table look-up per word, because the
product of embedding and filter is computed once per known word.  Scoring a
text therefore costs a few look-ups per word.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.quality_forest import calibrated_limit, score_counts
from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table, whole_row
from sillage.llm.word_arrays import NOT_ALNUM, Texts, column_slices
from sillage.operators.joins import join_small

#: Texts that one learner gets, until there are MAX_LEARNERS; from then on each gets more.
LEARNER_TEXTS, MAX_LEARNERS = 8_000, 64
EPOCHS, BATCH, MIN_STEPS = 6, 128, 200
#: Numbers of a learner's weights in one row.
STRETCH = 1 << 16
_WEIGHTS = pa.schema([("learner", pa.int64()), ("texts", pa.int64()), ("name", pa.string()), ("at", pa.int64()),
                      ("values", pa.binary())])
BUCKET_BITS = 20
WIDTHS = (1, 2, 3)
DIM, FILTERS = 8, 8
PAD = 0


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every lower-case word, and the bounds of each text's words."""
    words = texts.pieces(NOT_ALNUM, lower=True)
    return (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds


def padded(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts max(WIDTHS) padding rows after each text, so that no filter reaches into the next one."""
    gap = max(WIDTHS)
    starts = bounds[:-1] + gap * np.arange(len(bounds) - 1)
    out = np.full(len(rows) + gap * len(starts), PAD, np.int32)
    out[np.arange(len(rows)) + np.repeat(gap * np.arange(len(starts)), np.diff(bounds))] = rows
    return out, starts


class TextClassifier:
    """Row 0 of the embeddings is padding, row 1 stands for all words that are rare in the training texts."""

    def __init__(self, row_of_bucket: np.ndarray, rows: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.row_of_bucket = row_of_bucket
        self.weights = {"words": random.normal(0, 0.1, (rows, DIM)).astype(np.float32)}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = random.normal(0, 0.5, (width, DIM, FILTERS)).astype(np.float32)
        self.weights["bias"] = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights["out"] = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.weights["offset"] = np.full(1, -1.0, np.float32)
        self.weights["words"][PAD] = 0

    def tables(self) -> list[list[np.ndarray]]:
        """For each filter width and place in the filter, every known word's contribution."""
        return [[self.weights["words"] @ part for part in self.weights[f"filter{width}"]] for width in WIDTHS]

    def pooled(self, rows: np.ndarray, starts: np.ndarray, tables: list, where: bool = False):
        """Each filter's largest answer in each text, and with ``where`` the place of it."""
        best, places = [], []
        for parts in tables:
            answer = parts[0][rows]
            for k, part in enumerate(parts[1:], 1):
                answer[:-k] += part[rows[k:]]
            answer[rows == PAD] = -1e9
            top = np.maximum.reduceat(answer, starts, axis=0)
            best.append(top)
            if where:
                lengths = np.diff(np.append(starts, len(rows)))
                place, column = np.nonzero(answer == np.repeat(top, lengths, axis=0))
                text = np.searchsorted(starts, place, side="right") - 1
                at = np.zeros(top.shape, np.int64)
                at[text[::-1], column[::-1]] = place[::-1]
                places.append(at)
        return np.concatenate(best, axis=1), places

    def score(self, buckets: np.ndarray, bounds: np.ndarray, tables: list | None = None) -> np.ndarray:
        rows, starts = padded(self.row_of_bucket[buckets], bounds)
        best, _ = self.pooled(rows, starts, tables or self.tables())
        z = np.maximum(best + self.weights["bias"], 0) @ self.weights["out"] + self.weights["offset"]
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def gradients(self, rows: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        best, places = self.pooled(rows, starts, self.tables(), where=True)
        hidden = np.maximum(best + w["bias"], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["offset"], -30, 30))) - toxic) / len(toxic)
        back = error[:, None] * w["out"] * (hidden > 0)
        grads = {"out": hidden.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(axis=0),
                 "words": np.zeros_like(w["words"])}
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            grads[f"filter{width}"] = np.zeros_like(w[f"filter{width}"])
            for k in range(width):
                word = rows[np.minimum(places[i] + k, len(rows) - 1)]
                grads[f"filter{width}"][k] = np.einsum("tfd,tf->df", w["words"][word], part)
                np.add.at(grads["words"], word, part[:, :, None] * w[f"filter{width}"][k].T)
        grads["words"][PAD] = 0
        return grads


def start_model(known: np.ndarray) -> TextClassifier:
    """An untrained classifier with an embedding for each of the word buckets ``known``, and one for all others."""
    row_of_bucket = np.ones(1 << BUCKET_BITS, np.int32)
    row_of_bucket[known] = np.arange(2, len(known) + 2)
    return TextClassifier(row_of_bucket, len(known) + 2)


class Adam:
    """Trains a classifier by Adam on the logistic loss."""

    def __init__(self, model: TextClassifier, rate: float = 0.01):
        self.model, self.rate, self.steps = model, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray, random: np.random.Generator) -> None:
        """One pass over ``texts``, each the buckets of its words."""
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            part = [texts[i] for i in order[start : start + BATCH]]
            bounds = np.concatenate(([0], np.cumsum([len(t) for t in part])))
            rows, starts = padded(self.model.row_of_bucket[np.concatenate(part)], bounds)
            self.steps += 1
            for name, g in self.model.gradients(rows, starts, toxic[order[start : start + BATCH]]).items():
                self.first[name] += 0.1 * (g - self.first[name])
                self.second[name] += 0.001 * (g * g - self.second[name])
                self.model.weights[name] -= (self.rate * (self.first[name] / (1 - 0.9 ** self.steps)) / (
                    np.sqrt(self.second[name] / (1 - 0.999 ** self.steps)) + 1e-8)).astype(np.float32)


def _mean(parts: pd.DataFrame) -> pd.DataFrame:
    """The mean of one stretch of the learners' weights, each counting by its texts."""
    parts = parts.sort_values("learner")
    values = np.stack([np.frombuffer(v, np.float32) for v in parts["values"]])
    mean = np.average(values, axis=0, weights=parts.texts.to_numpy())
    return parts[["name", "at"]].head(1).assign(values=[mean.astype(np.float32).tobytes()])


def train(rows: DataFrame) -> TextClassifier | None:
    """A classifier that has learned from all ``rows`` (doc_id, toxic, words); None if one class is missing.

    The rows are dealt to learners.  In each round every learner passes over
    its rows, starting from the same weights, and the mean of their weights
    starts the next round.  Words of fewer than eight texts (two to seven, when
    there are under 3,000 texts) share one embedding.
    """
    n, n_toxic = rows.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if n_toxic in (0, n):
        return None
    seen = rows.select(F.explode(F.array_distinct("words")).alias("bucket")).groupBy("bucket").count()
    known = seen.filter(F.col("count") >= min(8, max(2, n // 400))).agg(F.sort_array(F.collect_list("bucket"))).first()[0]
    model = start_model(np.array(known, np.int64))
    learners = min(MAX_LEARNERS, -(-n // LEARNER_TEXTS))
    rounds = 1 if learners == 1 else EPOCHS
    passes = max(EPOCHS, -(-MIN_STEPS * BATCH * learners // n)) // rounds
    dealt = rows.select("toxic", "words", F.xxhash64("doc_id", "words").alias("place"))
    for turn in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, adam, texts = copy.deepcopy(shared.value), None, 0
            for batch in batches:
                if not adam:
                    learner = batch.column("place")[0].as_py()
                    adam, random = Adam(own), np.random.default_rng([turn, learner & 0xFFFFFFFF])
                words = [np.asarray(w, np.int32) for w in batch.column("words").to_numpy(zero_copy_only=False)]
                toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.float32)
                texts += len(words)
                for _ in range(passes):
                    adam.learn(words, toxic, random)
            for name, values in own.weights.items() if adam else ():
                for at in range(0, values.size, STRETCH):
                    yield pa.RecordBatch.from_pylist([{"learner": learner, "texts": texts, "name": name, "at": at,
                                                       "values": values.ravel()[at : at + STRETCH].tobytes()}], _WEIGHTS)

        learned = dealt.repartition(learners, "place").sortWithinPartitions("place").mapInArrow(
            learn, "learner long, texts long, name string, at long, values binary")
        means = stored(learned.groupBy("name", "at").applyInPandas(_mean, "name string, at long, values binary"), "toxicity")
        for name, parts in means.toPandas().sort_values("at").groupby("name"):
            model.weights[name] = np.frombuffer(b"".join(parts["values"]), np.float32).reshape(model.weights[name].shape)
        shared.destroy()
    return model


def _buckets(text: pa.Array) -> pa.Array:
    parts = [word_buckets(Texts.of(part)) for part in column_slices(text)]
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets)) for buckets, bounds in parts]
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by checksum of the id, on which scores can be judged because their labels are not learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _labelled_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, toxic, words) of every labelled document with words."""
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = join_small(docs.select("doc_id", "lang", "text"), known, ["doc_id"]).select(
        "doc_id", "lang", "toxic", F.arrow_udf(_buckets, "array<int>")("text").alias("words"))
    return stored(rows, "toxicity").filter("size(words) > 0")


def _judged(rows: DataFrame, model: TextClassifier) -> DataFrame:
    """(lang, toxic, toxicity) of labelled rows."""
    shared = rows.sparkSession.sparkContext.broadcast((model, model.tables()))

    @F.arrow_udf("double")
    def score_words(words: pa.Array) -> pa.Array:
        classifier, tables = shared.value
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.array(classifier.score(words.flatten().to_numpy(), bounds, tables))

    return rows.select("lang", "toxic", score_words("words").alias("toxicity"))


def with_toxicity(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> DataFrame:
    """``docs`` with the columns ``toxicity`` (0 to 1) and ``is_toxic``.

    The score comes from the text alone, by a classifier that has learned from
    all ``labels``.  ``is_toxic`` compares it with a limit set for the document's
    language on all labelled rows, each scored by a classifier that has learned
    from the half without it; languages with fewer than ten toxic ones share a
    limit.  With ``hold_out``, labels of held-out documents are not used, and a
    fifth of the others sets the limits and does not train the classifier.
    Null and empty texts get the score of a text without known words.  Labels of
    one class only, or none, leave nothing to learn: every score is then 0.
    """
    rows = _labelled_rows(docs, labels.filter(~held_out()) if hold_out else labels)
    kept_back = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = train(rows.filter(~kept_back) if hold_out else rows)
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables()))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        classifier, tables = shared.value
        parts = [classifier.score(*word_buckets(Texts.of(part)), tables) for part in column_slices(text)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    if hold_out:
        judged = _judged(rows.filter(kept_back), model)
    else:
        in_first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
        first, second = rows.filter(in_first), rows.filter(~in_first)
        # a half with one class only teaches nothing
        judged = _judged(first, train(second) or model).union(_judged(second, train(first) or model))
    rounded, *counts = score_counts(F.col("toxicity"), F.col("toxic") == 0)
    tried = judged.groupBy("lang", rounded).agg(*counts).toPandas()
    limit = F.lit(min(max(calibrated_limit(tried), 0.1), 0.9))
    for name, own in tried.groupby("lang"):
        if own.bad.sum() >= 10:
            limit = F.when(F.col("lang") == name, min(max(calibrated_limit(own), 0.1), 0.9)).otherwise(limit)
    return docs.withColumn("toxicity", score("text")).withColumn("is_toxic", F.col("toxicity") >= limit)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = with_toxicity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns."""
    scored = with_toxicity(docs.select(whole_row(docs), "doc_id", "lang", "text"), labels, hold_out=False)
    return scored.filter(~F.col("is_toxic")).select("document.*")
