"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sillage.sources.workspace import new_folder, store


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Unlike a cached table it survives the loss of executors, and later plans
    start from the files instead of repeating the work.
    """
    return store(df, new_folder(df.sparkSession, name))
