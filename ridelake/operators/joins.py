"""Joins against reference-sized tables, broadcast only behind a size check.

The station reference is small at every scale, but nothing in the schema proves
that.  ``join_bounded`` counts the small side first: under the bound it is
broadcast, so the large side is never shuffled for the join; above it the
ordinary shuffle join (with AQE's runtime re-planning) takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows the small side of a join may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_bounded(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows."""
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return large.join(side, on=on, how=how)
