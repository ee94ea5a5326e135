"""Ranking with explicit, deterministic tie rules.

Every ranking in the library states how ties break, so results never depend on
row order or partitioning.  Three shapes cover all uses:

* ``top_k`` keeps the k first rows overall.  ``orderBy().limit()`` plans as
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only those
  reach the final merge, so no full sort or single-task gather happens.
* ``first_per_group`` keeps the single first row of each group as an
  aggregation over a struct whose field order encodes the sort.  The partial
  aggregate runs before the shuffle, so a hot group costs one row per task.
* ``top_k_per_group`` numbers rows per group with ``row_number``; Spark inserts a
  ``WindowGroupLimit`` on both sides of the shuffle for small k, so again only k
  rows per group and task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The ``k`` first rows of ``df`` by ``order``; ``order`` must decide all ties."""
    return df.orderBy(*order).limit(k)


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    keep: Sequence[str],
) -> DataFrame:
    """One row per ``keys`` group: the row that sorts first by ``order``.

    ``order`` is a list of ``(column, direction)`` with direction ``"asc"`` or
    ``"desc"``; later entries break ties of earlier ones.  Numeric ``desc``
    columns are negated so that one ``min`` over a struct picks the winner.
    ``keep`` lists the columns of the winning row to return besides the keys.
    NULLs in an ordering column sort first, as ``min`` over structs does.
    """
    fields = []
    for i, (name, direction) in enumerate(order):
        col = F.col(name)
        if direction == "desc":
            col = -col
        elif direction != "asc":
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
        fields.append(col.alias(f"_o{i}"))
    payload = [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*fields, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of each ``keys`` group by ``order``, numbered 1 to k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)
