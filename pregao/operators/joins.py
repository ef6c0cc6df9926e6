"""Joins of a large table with a side whose size is measured before it is broadcast.

Several jobs join a very large input (raw lines, archive bytes, the whole
quote history) with a side that is small in practice: one row per file, per
archive or per search request. Shuffling the large input for such a join would
move all of it across the cluster, so the small side is broadcast instead, but
only after counting its rows: below ``max_rows`` it is broadcast, above it the
join is left to the planner (a shuffle join, with adaptive skew splitting).

The small side is first checkpointed to the shared checkpoint folder, so it
is computed once for both the count and the join, and its lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.session import materialize

# Largest broadcast side, measured as text.
DEFAULT_MAX_BYTES = 64 << 20


def fits_broadcast(small: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """Whether the rows of ``small``, written as JSON, take at most ``max_bytes``."""
    size = small.select(F.octet_length(F.to_json(F.struct("*"))).alias("n")).agg(F.sum("n")).first()[0]
    return (size or 0) <= max_bytes


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` when it is measured to fit."""
    kept = materialize(small)
    side = F.broadcast(kept) if fits_broadcast(kept, max_bytes) else kept
    return large.join(side, on, how)
