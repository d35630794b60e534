"""Scores texts with a word-pair language model that backs off by Katz's rule.

A word seen after its predecessor in the training texts gets its Good-Turing
discounted share of that predecessor's count.  What the discounts free is
dealt to all other words in proportion to their own probability, by a weight
that makes the probabilities after every predecessor sum to one.  Unknown
words count as one further word.

Documents are spread over blocks of some megabytes.  Each block asks for the
counts of its distinct words and word pairs, which lie in tables partitioned
by hash; so a frequent pair is one entry per block, however many documents
hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table
from sillage.llm.word_arrays import WHITE, Texts, column_slices, mix

BLOCK_BYTES, PART_BYTES, SLICE_BYTES = 16 << 20, 16 << 20, 1 << 19
#: Counts up to this one are discounted.
SMALL_COUNTS = 5
END = np.uint64(0x5E0D)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes that compress well: all first bytes, then all second ones, and so on."""
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


class Block:
    """The tokens of some texts (their words, then one end each) and the distinct words and pairs among them."""

    def __init__(self, texts: pa.ChunkedArray):
        hashes, sizes = [], []
        for part in (part for chunk in texts.chunks for part in column_slices(chunk, SLICE_BYTES)):
            pieces = Texts.of(part).pieces(WHITE, lower=True)
            hashes.append(pieces.hashes)
            sizes.append(np.diff(pieces.bounds) + 1)
        sizes = np.concatenate(sizes)
        ends = np.cumsum(sizes) - 1
        self.text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        tokens = np.insert(np.concatenate(hashes), ends - np.arange(len(ends)), END)
        del hashes
        self.words, self.word = _distinct(tokens)
        # every text starts after an end, so the count of ends is that of starts
        self.before = np.roll(self.word, 1)
        self.before[np.append(0, ends[:-1] + 1)] = np.searchsorted(self.words, END)
        tokens += self.words[self.before] * _ODD
        self.pairs, self.pair = _distinct(mix(tokens))

    def pair_at(self) -> np.ndarray:
        """One place in the texts for each distinct pair."""
        at = np.zeros(len(self.pairs), np.int32)
        at[self.pair] = np.arange(len(self.pair))
        return at


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each value among them."""
    # as np.unique does it, with less than half of its memory: blocks are large and several share a machine
    order = np.argsort(values).astype(np.int32)
    ordered = values[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    distinct = ordered[first]
    del ordered
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return distinct, place


def _part_bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the keys of each of ``parts`` (a power of two) equal ranges of hashes start and end."""
    firsts = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts) if parts > 1 else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def _ask(table: pa.Table, parts: int) -> pa.Table:
    """A block's distinct words (parts 0 and up) and pairs (the parts after) with their counts in training texts."""
    block = Block(table["text"])
    learns = table["learns"].to_numpy()[block.text]
    rows = []
    for order, keys, place in ((0, block.words, block.word), (1, block.pairs, block.pair)):
        counts = np.bincount(place, weights=learns, minlength=len(keys)).astype(np.int64)
        bounds = _part_bounds(keys, parts)
        for part in np.flatnonzero(np.diff(bounds)):
            at = slice(bounds[part], bounds[part + 1])
            # the keys are sorted: their differences are smaller numbers
            rows.append((order * parts + int(part), pack(np.diff(keys[at], prepend=np.uint64(0)).view(np.int64)), pack(counts[at])))
    part, keys, counts = zip(*rows)
    block_id = pa.array([table["block"][0].as_py()] * len(rows), pa.int64())
    return pa.table([block_id, pa.array(part, pa.int32()), pa.array(keys), pa.array(counts)],
                    ["block", "part", "keys", "counts"])


def _answer(table: pa.Table, parts: int) -> pa.Table:
    """Counts over all blocks, in the order asked.

    The lowest bit marks the block that answers for a word or pair where each
    may be summed only once.  ``spectrum`` (on one row of the part) has the sum
    of the counts, the number of known keys, and the keys seen 1, 2, ... times.
    """
    table = table.sort_by("block")
    asked = [np.cumsum(unpack(k.as_py()).view(np.uint64)) for k in table["keys"]]
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([unpack(c.as_py()) for c in table["counts"]])).astype(np.int64)
    answers = totals[place] * 2
    answers[first] += 1
    small = np.bincount(totals[totals <= SMALL_COUNTS + 1], minlength=SMALL_COUNTS + 2)[1:]
    part = table["part"][0].as_py()
    spectrum = [int(totals.sum()), int((totals > 0).sum()), *small.tolist()]
    answers = [pack(a) for a in np.split(answers, np.cumsum([len(a) for a in asked])[:-1])]
    return pa.table([table["block"], table["part"], pa.array(answers), pa.array([part // parts] * len(answers), pa.int32()),
                     pa.array([spectrum] + [None] * (len(answers) - 1), pa.list_(pa.int64()))],
                    ["block", "part", "answers", "pairs", "spectrum"])


class Discounts:
    """Good-Turing discounts of small counts, from how many keys have each count.

    Where these numbers are too few to give discounts between 0 and 1, every
    count is lowered by a half instead.
    """

    def __init__(self, spectrum: list[int]):
        self.total, self.known, *seen = spectrum
        r = np.arange(1, SMALL_COUNTS + 1)
        n, above = np.array(seen[:-1], float), np.array(seen[1:], float)
        self.small = None
        if n.all() and above.all():
            rest = (SMALL_COUNTS + 1) * above[-1] / n[0]
            kept = ((r + 1) * above / (n * r) - rest) / (1 - rest) if rest < 1 else np.zeros(1)
            if ((kept > 0) & (kept < 1)).all():
                self.small = np.concatenate(([0.0], kept * r))
        self.freed = self.known / 2 if self.small is None else float(n @ (r - self.small[1:]))

    def lowered(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts; 0 stays 0."""
        if self.small is None:
            return np.maximum(counts - 0.5, 0)
        return np.where(counts <= SMALL_COUNTS, self.small[np.minimum(counts, SMALL_COUNTS)], counts)


def _evaluate(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Per text its sums so far, the words before pairs never seen, and what the block adds to the backoff weights."""
    block = Block(docs["text"])
    answers = answers.sort_by("part")
    spectra = answers["spectra"][0].as_py()
    words, pairs = Discounts(spectra[0]), Discounts(spectra[1])
    got = np.concatenate([unpack(a.as_py()) for a in answers["answers"]])
    word_count, (pair_count, pair_is_ours) = got[: len(block.words)] >> 1, (got[len(block.words):] >> 1, got[len(block.words):] & 1)
    # one more than the counts, so that some probability is always left for the unseen
    unknown = (words.freed + 1) / (words.total + 1)
    alone = np.where(word_count > 0, words.lowered(word_count) / (words.total + 1), unknown)
    share = pairs.lowered(pair_count)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.text, weights=values, minlength=len(docs))

    seen = (pair_count > 0)[block.pair]
    score = np.log10(alone)[block.word]
    score[seen] = np.log10(np.where(share > 0, share, 1))[block.pair[seen]] - np.log10(word_count + 1)[block.before[seen]]
    score = per_text(score)
    waits = ~seen & (word_count > 0)[block.before]
    base = per_text(np.log10((word_count + 1) / (words.total + words.known + 1))[block.word])
    waiting = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(per_text(waits)))).astype(np.int32)),
        pa.array(block.words[block.before[waits]].view(np.int64)))

    ours = (pair_is_ours == 1) & (pair_count > 0)
    at = block.pair_at()[ours]
    held = np.bincount(block.before[at], weights=share[ours], minlength=len(block.words)) / (word_count + 1)
    covered = np.bincount(block.before[at], weights=alone[block.word[at]], minlength=len(block.words))
    led = np.flatnonzero(held)
    parts = pa.StructArray.from_arrays(
        [pa.array(block.words[led].view(np.int64)), pa.array(held[led], pa.float64()), pa.array(covered[led], pa.float64())],
        ["word", "held", "covered"])
    parts = pa.ListArray.from_arrays(pa.array([0] + [len(led)] * len(docs), pa.int32()), parts)  # all on the first row
    row = (docs["block"][0].as_py() << 32) + np.arange(len(docs))
    return pa.table({
        "row": row, "doc_id": docs["doc_id"], "held_out": pa.array(~docs["learns"].to_numpy()),
        "n_tokens": np.bincount(block.text), "n_known": per_text((word_count > 0)[block.word]).astype(np.int64),
        "train_tokens": np.full(len(docs), words.total), "base_score": base, "score": score,
        "waiting": waiting, "parts": parts})


def text_scores(docs: DataFrame, learns: F.Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learned from the rows for which ``learns`` holds.

    Words stand between ASCII white space, with A-Z in lower case; each text
    has one more token, its end.  Null texts count as empty: only their end is
    scored.  ``base_score`` takes each word by itself and adds one to all
    counts.  Repeated rows count and score as often as they stand.  Without
    rows to learn from, every token is the one unknown word, whose probability
    is 1.  Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts = 1 << int(size // PART_BYTES).bit_length()

    def ask(texts: pa.Table) -> pa.Table:
        return _ask(texts, parts)

    def answer(questions: pa.Table) -> pa.Table:
        return _answer(questions, parts)

    spread = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"), "text",
        F.coalesce(learns, F.lit(False)).alias("learns"))
    asked = spread.groupBy("block").applyInArrow(ask, "block long, part int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(
        answer, "block long, part int, answers binary, pairs int, spectrum array<long>")
    sums = [[F.sum(F.when(F.col("pairs") == order, F.col("spectrum")[i])) for i in range(SMALL_COUNTS + 3)] for order in (0, 1)]
    spectra = answers.agg(F.array(*(F.array(*s) for s in sums)).alias("spectra"))
    told = answers.select("block", "part", "answers").crossJoin(F.broadcast(spectra))
    seen = stored(spread.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _evaluate, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, waiting array<long>, "
        "parts array<struct<word: long, held: double, covered: double>>"), "text-scores")
    weights = seen.select(F.inline("parts")).groupBy("word").agg(
        ((1 - F.sum("held")) / (1 - F.sum("covered"))).alias("weight"))
    backed_off = seen.select("row", F.explode("waiting").alias("word")).join(weights, "word").groupBy("row").agg(
        F.sum(F.log10("weight")).alias("backoff"))
    return seen.drop("waiting", "parts").join(backed_off, "row", "left").withColumn(
        "score", F.col("score") + F.coalesce("backoff", F.lit(0.0))).drop("row", "backoff")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by checksum of the id, is held out from learning."""
    return text_scores(corpus_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
