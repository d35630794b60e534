"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct five-word shingles.  Two documents are
linked when their sets' Jaccard similarity is at least 0.75, and documents
that are linked directly or through others form a group.

* 128 minima are taken over each set.  Groups of four minima are hashed to 32
  band keys; two sets of similarity 0.75 share no key with a probability of
  5 in a million, and more similar ones more rarely.
* Of each minimum only the two lowest bits are kept, packed into four 64-bit
  words.  The share of equal bit pairs, corrected for chance agreement,
  estimates the similarity of a candidate pair by counting bits.  Pairs
  estimated more than six standard errors below the threshold are dropped.
* All others are confirmed on their full shingle sets.

Copies with equal sets are folded into one representative first, so a page
copied a thousand times costs as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.link_classes import link_classes
from sillage.llm.stored import stored
from sillage.llm.word_arrays import Texts, mix, shingle_sets, text_slices
from sillage.llm.tables import corpus_table
from sillage.operators.joins import join_small

WORDS = 5
THRESHOLD_PCT = 75
MINIMA, PER_BAND, KEPT_BITS = 128, 4, 2
CHANCE = 0.5 ** KEPT_BITS
#: Standard error of the estimate at the threshold.
ESTIMATE_ERROR = ((CHANCE + (1 - CHANCE) * 0.75) * (1 - CHANCE) * 0.25 / MINIMA) ** 0.5 / (1 - CHANCE)

_random = np.random.default_rng(128)
_FLIP = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = mix(np.arange(1, MINIMA // PER_BAND + 1, dtype=np.uint64))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 128 hash functions."""
    low = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    room = np.empty((MINIMA, min(len(short), 512)), np.uint32)
    for start in range(0, len(short), 512):
        part = short[start : start + 512]
        values = np.bitwise_xor(part, _FLIP, out=room[:, : len(part)])
        np.minimum(low, np.multiply(values, _FACTOR, out=values).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """32 keys for each row of minima."""
    keys = np.tile(_BAND, (len(low), 1))
    for k in range(PER_BAND):
        keys = mix(keys + low[:, k::PER_BAND])
    return keys.view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """For each row the lowest bits of all minima, then their second bits, 64 to a word."""
    planes = [np.packbits((low >> np.uint32(k)).astype(np.uint8) & 1, axis=1) for k in range(KEPT_BITS)]
    return np.hstack(planes).view(np.int64)


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Row i of ``values`` as a list where ``filled`` is true, else an empty list."""
    ends = np.cumsum(filled * values.shape[1])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values[filled].ravel()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(Texts.of(batch.column("text")), WORDS)
        low = np.stack([minima(items) for items in sets])
        size = np.array([len(items) for items in sets])
        items = np.concatenate(sets)
        ends = np.append(0, np.cumsum(size))
        sums = [np.diff(np.append(np.uint64(0), np.cumsum(x))[ends]).view(np.int64) for x in (items, mix(items))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()), *map(pa.array, sums),
             _lists(band_keys(low), size > 0), _lists(packed_bits(low), size > 0)],
            ["id", "n_shingles", "sum1", "sum2", "bands", "bits"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = [x.view(np.int64) for x in shingle_sets(Texts.of(batch.column("text")), WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])


def estimated_similarity(x: str | F.Column, y: str | F.Column) -> F.Column:
    """Similarity of two packed signatures, corrected for bits that agree by chance."""
    half = MINIMA // 64
    differ = [F.get(x, F.lit(k)).bitwiseXOR(F.get(y, F.lit(k))) for k in range(half * KEPT_BITS)]
    unequal = sum(F.bit_count(differ[k].bitwiseOR(differ[k + half])) for k in range(half))
    return ((1 - unequal / F.lit(MINIMA)) - CHANCE) / (1 - CHANCE)


def may_be_similar(x: F.Column, y: F.Column) -> F.Column:
    """Whether two sets, given their sizes and packed signatures, can be similar enough."""
    return (100 * F.least(x.n_shingles, y.n_shingles) >= THRESHOLD_PCT * F.greatest(x.n_shingles, y.n_shingles)) & (
        estimated_similarity(x.bits, y.bits) >= THRESHOLD_PCT / 100 - 6 * ESTIMATE_ERROR)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest id of the document's group, its own when
    nothing is similar.  Null and blank texts have no shingles and stay alone.
    Rows that repeat an id belong to one document: whatever is linked to one
    of them is linked to all.  Rows with a null id take no part and keep a
    null component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "id long, n_shingles long, sum1 long, sum2 long, bands array<long>, bits array<long>"), "minhash")
    filled = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    same = ["n_shingles", "sum1", "sum2"]
    copies = filled.groupBy(*same).agg(F.min("id").alias("first"))
    chosen = stored(filled.groupBy(*same).agg(F.min(F.struct("id", "bands", "bits")).alias("x")).select(
        "x.id", "x.bands", "x.bits", *same), "minhash")

    traits = chosen.select("id", F.struct("n_shingles", "bits").alias("traits"))

    def confirm(pairs: DataFrame) -> DataFrame:
        close = pairs.join(traits.toDF("a", "x"), "a").join(traits.toDF("b", "y"), "b").filter(
            may_be_similar(F.col("x"), F.col("y"))).select("a", "b").distinct()
        close = stored(close, "minhash")
        wanted = stored(close.select(F.col("a").alias("id")).union(close.select("b")).distinct(), "minhash")
        sets = join_small(texts, wanted, ["id"], "left_semi").mapInArrow(_full_sets, "id long, items array<long>")
        sets = stored(sets, "minhash")
        both = F.size(F.array_intersect("x", "y"))
        return close.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").filter(
            100 * both >= THRESHOLD_PCT * (F.size("x") + F.size("y") - both)).select("a", "b").distinct()

    def linkable(ids: DataFrame) -> DataFrame:
        """Ids of which three quarters of the shingles also occur in other texts; with fewer no link is possible.

        It spares comparing all documents that share a long passage and nothing else.
        """
        sets = stored(join_small(texts, stored(ids, "minhash"), ["id"], "left_semi").mapInArrow(
            _full_sets, "id long, items array<long>"), "minhash")
        alone = sets.select("id", F.explode("items").alias("item")).groupBy("item").agg(
            F.min("id").alias("id"), F.max("id").alias("last")).filter("id = last").groupBy("id").agg(
            F.count("*").alias("alone"))
        sizes = sets.groupBy("id").agg(F.max(F.size("items")).alias("size"), F.count("*").alias("texts"))
        return sizes.join(alone, "id", "left").filter(
            "texts > 1 OR 100 * (size - coalesce(alone, 0)) >= %d * size" % THRESHOLD_PCT).select("id")

    # an id that occurs with several texts joins their groups
    sets = filled.select("id", *same).join(copies, same).select("id", "first")
    several = sets.groupBy("id").agg(F.min("first").alias("a")).join(sets, "id").filter("first > a")
    near = link_classes(chosen.select(F.explode("bands").alias("key"), "id"), confirm, "minhash", traits, may_be_similar,
                        also=several.select("a", F.col("first").alias("b")), linkable=linkable)
    found = copies.join(near.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("class", "first").alias("component_id"))
    return signed.select("id", *same).join(found, same, "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per near-duplicate group, the one with the smallest id.

    Of rows that repeat a kept id one stays; rows with a null id all stay.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.filter("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    repeated = groups.groupBy("id").count().filter("count > 1 AND id IS NOT NULL").select(F.col("id").alias("doc_id"))
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
