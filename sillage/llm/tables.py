"""The text corpus: documents, labels, benchmark items, web pages and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def whole_row(docs: DataFrame) -> F.Column:
    """All columns of ``docs`` as one, ``document``, so that working columns beside it cannot clash with them."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it while ``docs`` has such a column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name
