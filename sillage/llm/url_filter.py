"""URL filter: host and path rules, then a large list of blocked URLs.

The list may hold far more URLs than fit beside the pages, so it is condensed
into a blocked Bloom filter: a table of 256-bit blocks in which each listed URL
sets six bits of one block.  A page whose bits are not all set is not listed.
The few others go through an exact join with the list, which removes the
filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.operators.joins import join_small

BITS_PER_URL, BITS_SET, BLOCK_WORDS = 16, 6, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: str) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: str) -> F.Column:
    """Host, path and query without scheme, ``www.``, fragment, campaign parameters and closing slash; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_"))), "&")
    site = F.regexp_replace(host(url), r"^www\.", "")
    return F.when(site != "", F.concat(site, F.regexp_replace(path(url), "/+$", ""), F.when(
        query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _block(n_blocks: int) -> F.Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(n_blocks)).alias("block")


def _masks() -> list[F.Column]:
    """The URL's six bits, as one mask for each 64-bit word of its block."""
    spread = F.xxhash64(F.lit(1), "canonical")
    places = [F.shiftright(spread, 8 * i).bitwiseAND(64 * BLOCK_WORDS - 1) for i in range(BITS_SET)]
    masks = []
    for word in range(BLOCK_WORDS):
        mask = F.lit(0).cast("long")
        for place in places:
            own = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
            mask = mask.bitwiseOR(F.when(F.shiftright(place, 6) == word, own).otherwise(F.lit(0).cast("long")))
        masks.append(mask.alias(f"mask{word}"))
    return masks


def bloom_blocks(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter's non-empty blocks for the column ``canonical`` of ``listed``."""
    return listed.select(_block(n_blocks), *_masks()).groupBy("block").agg(
        *(F.bit_or(f"mask{w}").alias(f"word{w}") for w in range(BLOCK_WORDS)))


def judged_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages`` (page_id, url).

    ``rules`` holds (verdict, host, path): a rule fits its host and all
    subdomains when the path starts with the rule's; of several the longest
    decides, and with equal lengths the one with the longer host.  Pages that no
    rule fits are blocked when ``listed`` (url) names them.  Pages without a
    URL, or one without a host, are allowed.
    """
    listed = stored(listed.select(canonical("url").alias("canonical")).filter("canonical IS NOT NULL").distinct(), "urls")
    n_blocks = listed.count() * BITS_PER_URL // (64 * BLOCK_WORDS) + 1
    rule = verdict = F.lit(None).cast("string")
    for decision, site, start in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, site + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    parts = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), canonical("url").alias("canonical"))
    parts = parts.withColumns({"rule": rule, "ruled": verdict}).withColumn(
        "block", F.when(F.col("canonical").isNotNull(), _block(n_blocks)))
    tested = join_small(parts, bloom_blocks(listed, n_blocks), ["block"], "left")
    possible = F.coalesce(_all_set(), F.lit(False))
    tested = stored(tested.select("page_id", "host", "path", "canonical", "rule", "ruled", possible.alias("possible")), "urls")
    hits = tested.filter("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    every = hits.unionByName(tested.filter("NOT possible").withColumn("listed", F.lit(False)))
    found = F.coalesce("listed", F.lit(False))
    return every.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(found, "block").otherwise(
        "allow")).alias("verdict"), found.alias("listed"))


def _all_set() -> F.Column:
    test = F.lit(True)
    for word, mask in enumerate(_masks()):
        test = test & (F.col(f"word{word}").bitwiseAND(mask) == mask)
    return test
