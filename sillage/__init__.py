"""Retail analytics for a fragrance shop, written as Spark DataFrame jobs.

Every public job takes a SparkSession and the folder that holds the shop's
Parquet tables, and returns a lazy DataFrame; jobs that store tables also
take an output folder.  The jobs live in ``sillage.plans`` by theme;
``sillage.sources`` reads the tables and document feeds, ``sillage.functions``
holds shared column expressions, ``sillage.operators`` the distributed
building blocks (exact global quintiles, salted pair generation, size-checked
small-side joins) and ``sillage.streaming`` the purchase feed as a stream.
``python -m sillage`` lists and runs the jobs.
"""

__all__ = ["Tables"]

from sillage.sources.tables import Tables
