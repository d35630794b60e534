"""Benchmark items that occur in documents, by the shingles of item-sized windows.

1. The similarity of a window and an item is that of their five-word shingles,
   weighted by how often each occurs: the sum of the smaller counts over that
   of the larger.  At 0.75 or more, at least that share of the item's shingles
   must occur in the text, so all other pairs of text and item are dropped
   after counting; no similar pair is lost.
2. For the pairs left, windows as long as the item are laid over the text and
   compared in full.  A window can slide to the next shingle of the item
   without losing one, so those that start at such a shingle, and hold enough
   of them, include a best one even where parts of the item changed places.
3. The 64-bit SimHash of the words says how far a window found is from the item
   word by word; it drops nothing.

Only DataFrame functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table, whole_row
from sillage.llm.text_columns import alnum_words, shingles
from sillage.operators.joins import join_small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
BLOCKS, BLOCK_BITS = 4, 16


def with_simhash(df: DataFrame) -> DataFrame:
    """Adds the SimHash of ``words`` as four 16-bit blocks; a bit is set when most of the words' hashes have it."""

    def block(b: int) -> F.Column:
        def bit(j: int) -> F.Column:
            mask = F.lit(1 << (b * BLOCK_BITS + j)) if b * BLOCK_BITS + j < 63 else F.lit(-(1 << 63))
            votes = F.size(F.filter("hashes", lambda h: h.bitwiseAND(mask) != 0))
            return F.when(2 * votes > F.size("hashes"), 1 << j).otherwise(0)

        return sum((bit(j) for j in range(1, BLOCK_BITS)), bit(0))

    return df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "blocks", F.array(*(block(b) for b in range(BLOCKS)))).drop("hashes")


def weighted_similarity(x: str, y: str) -> F.Column:
    """Sum of the smaller counts of each element over the sum of the larger ones."""

    def count(array: str, item: F.Column) -> F.Column:
        return F.size(F.filter(array, lambda other: other == item))

    common = F.aggregate(F.array_intersect(x, y), F.lit(0), lambda total, item: total + F.least(
        count(x, item), count(y, item)))
    return common / (F.size(x) + F.size(y) - common)


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(key, doc_id, item_id, first_word, n_words, distance, similarity): the best window for each document and item.

    ``docs`` has doc_id and text, ``items`` item_id and text; ``key`` hashes
    both columns of ``docs`` and so also names rows without an id.  Texts are
    compared by their letters and digits, whatever their case and punctuation.
    Null and empty texts match nothing.  An item of fewer than five words is
    found only in a document that holds nothing else.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), alnum_words("text").alias("words"))
    items = stored(with_simhash(items.select("item_id", alnum_words("text").alias("words")).filter(
        "size(words) > 0").distinct()).select(
            "item_id", F.xxhash64("item_id", "words").alias("item"), F.size("words").alias("item_words"),
            F.col("blocks").alias("item_blocks"), shingles("words", SHINGLE_WORDS).alias("item_shingles")), "benchmark")
    known = items.select("item", F.size("item_shingles").alias("n"), F.posexplode("item_shingles").alias("place", "shingle"))
    # the outer form, because Spark would test the plain one's array in a filter that splits every text again
    found = join_small(texts.select("key", F.posexplode_outer(shingles("words", SHINGLE_WORDS)).alias("at", "shingle")), known,
                       ["shingle"])
    pairs = found.groupBy("key", "item", "n").agg(
        F.collect_set("place").alias("places"), F.sort_array(F.collect_set("at")).alias("ats"),
        F.collect_set(F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("aligned")).filter(
            F.size("places") >= MIN_SIMILARITY * F.col("n"))
    enough = F.ceil(MIN_SIMILARITY * F.col("n")).cast("int")
    full = F.filter("ats", lambda at, i: F.get("ats", i + enough - 1) < at + F.col("n"))
    pairs = pairs.select("key", "item", F.array_union("aligned", full).alias("starts"))
    windows = join_small(texts.join(stored(pairs, "benchmark"), "key"), items, ["item"]).select(
        "doc_id", "key", "item_id", "item_blocks", "item_shingles", F.explode_outer(F.transform("starts", lambda start: F.struct(
            start.alias("start"), F.slice("words", start + 1, F.col("item_words")).alias("words")))).alias("w")).select(
                "*", "w.*").drop("w")
    close = windows.withColumn("shingles", shingles("words", SHINGLE_WORDS)).withColumn(
        "similarity", weighted_similarity("shingles", "item_shingles")).filter(F.col("similarity") >= MIN_SIMILARITY)
    distance = sum(F.bit_count(F.get("blocks", F.lit(b)).bitwiseXOR(F.get("item_blocks", F.lit(b)))) for b in range(BLOCKS))
    close = with_simhash(close).withColumn("distance", distance).withColumn("n_words", F.size("words"))
    best = F.max(F.struct("similarity", -F.col("distance"), -F.col("start"), "start", "n_words", "distance")).alias("x")
    return close.groupBy("key", "doc_id", "item_id").agg(best).select(
        "key", "doc_id", "item_id", F.col("x.start").alias("first_word"), "x.n_words", "x.distance", "x.similarity")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return benchmark_hits(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark")).drop("key")


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    hits = benchmark_hits(docs, items).select("key").distinct()
    return docs.select(whole_row(docs), F.xxhash64("doc_id", "text").alias("key")).join(hits, "key", "left_anti").select("document.*")
