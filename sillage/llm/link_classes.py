"""Classes of linked items, without forming all pairs of a large group.

Items that share a key (a band of a MinHash signature, a rare token) are
candidates for a link.  A group of thousands of near copies would give
millions of pairs, so links are looked for in two steps:

1. every item is compared with the most central item of its group, and the
   links found are joined into classes.  Near copies of one text are often too
   far apart to be linked to each other, but each is close to the original,
   which shares more keys with the others than any of them;
2. groups that still hold several classes are compared in full, but only
   across classes: pairs inside one class could not change the result.  What is
   known of both items rules out most pairs while they are joined.

The classes equal those of comparing every pair of every group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.operators.components import components
from sillage.operators.joins import join_small
from sillage.sources.workspace import new_folder


def _classes(links: DataFrame, name: str) -> DataFrame:
    return components(links, new_folder(links.sparkSession, name)).toDF("id", "class")


def link_classes(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], name: str, traits: DataFrame,
                 possible: Callable[[Column, Column], Column], also: DataFrame | None = None,
                 linkable: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(id, class) of every id that is linked to another one.

    ``members`` has rows (key, id); ids under one key are candidates.
    ``confirm`` takes candidate pairs (a, b) with a < b and returns those that
    are truly linked.  ``traits`` has a row (id, traits) per id; ``possible``
    tells from the traits of two ids whether they can be linked.  ``also`` may
    hold links (a, b) that are known already.  ``linkable`` takes the ids that
    step 2 is left with and returns those that may have a partner among them.
    """
    groups = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    groups = stored(groups.select("key"), name)
    members = stored(join_small(members, groups, ["key"]).distinct(), name)
    sizes = members.groupBy("key").count()
    shared = members.join(sizes, "key").groupBy("id").agg(F.sum("count").alias("shared"))
    central = members.join(shared, "id").groupBy("key").agg(F.max(F.struct("shared", "id")).alias("x")).select(
        "key", F.col("x.id").alias("pivot"))
    stars = members.join(central, "key").filter("id <> pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
    stars = stored(stars.distinct(), name)
    found = confirm(stars).select("a", "b")
    links = stored(found if also is None else found.union(also), name)
    classes = _classes(links, name)
    labelled = members.join(classes, "id", "left").select("key", "id", F.coalesce("class", "id").alias("class"))
    several = labelled.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter(
        "low < high").select("key")
    rest = stored(labelled.join(several, "key"), name)
    if linkable:
        rest = stored(rest.join(linkable(rest.select("id").distinct()), "id").select(*rest.columns), name)
    rest = stored(rest.select("key", "id", "class").join(traits, "id").select("key", "id", "class", "traits"), name)
    left, right = rest.toDF("key", "a", "class_a", "x"), rest.toDF("other_key", "b", "class_b", "y")
    across = left.join(right, (F.col("key") == F.col("other_key")) & (F.col("a") < F.col("b")) & (
        F.col("class_a") != F.col("class_b")) & possible(F.col("x"), F.col("y"))).select("a", "b").distinct()
    across = stored(across.join(stars, ["a", "b"], "left_anti"), name)
    if across.isEmpty():
        return classes
    return _classes(links.union(confirm(across).select("a", "b")), name)
