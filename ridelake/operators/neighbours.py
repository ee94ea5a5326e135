"""Pairs of consecutive rows per key, without sorting all rows of one key in one task.

A plain ``lead`` over a key gathers that key's whole history.  Here windows hold one
day of one key, and days are linked through their first and last rows, of which each
key has one per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(rows: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """Each row of ``rows`` with the next row of the same ``key``: structs ``earlier`` and ``later``.

    ``order`` names the sort columns, a timestamp first, and must decide all ties; it and
    ``keep`` are the fields of both structs.  The last row of a key is ``earlier`` in no pair.
    """
    fields = [*order, *[c for c in keep if c not in order]]
    dated = rows.select(key, F.to_date(order[0]).alias("_day"), F.struct(*fields).alias("earlier"))
    within = dated.withColumn("later", F.lead("earlier").over(Window.partitionBy(key, "_day").orderBy("earlier")))
    days = dated.groupBy(key, "_day").agg(F.min("earlier").alias("_first"), F.max("earlier").alias("earlier"))
    across = days.withColumn("later", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")))
    pairs = within.select(key, "earlier", "later").unionByName(across.select(key, "earlier", "later"))
    return pairs.where(F.col("later").isNotNull())
