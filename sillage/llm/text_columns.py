"""Words and shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

_NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def alnum_words(text: str | F.Column) -> F.Column:
    """Runs of letters, digits and non-ASCII characters, in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_ALNUM), "")


def spaced_words(text: str | F.Column) -> F.Column:
    """Words between ASCII white space, as written; none for null."""
    text = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def shingles(words: str, size: int = 5) -> F.Column:
    """Hash of every run of ``size`` words; fewer words count as one run, no words give none."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(
        F.array().cast("array<bigint>"))
