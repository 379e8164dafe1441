"""Join helpers: broadcast a lookup only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Default ceiling on rows of a lookup side that may be broadcast. A commune or
# cluster lookup is a few tens of thousands of rows; beyond the ceiling the
# join falls back to a shuffle join, whose skewed partitions adaptive
# execution splits.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` with a broadcast hint when it holds at most ``max_rows`` rows.

    Every task counts its own rows; a larger side is returned unhinted for a
    shuffle join.
    """
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several single-row results in one row, without a join.

    Each frame is padded with NULL columns for the others' fields, the
    frames are unioned, and a final aggregate over those few rows keeps the
    one non-NULL value of every column.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    padded = []
    for frame in frames:
        own = set(frame.columns)
        padded.append(frame.select(*[F.col(f.name) if f.name in own
                                     else F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in fields]))
    rows = padded[0]
    for frame in padded[1:]:
        rows = rows.unionByName(frame)
    return rows.agg(*[F.max(f.name).alias(f.name) for f in fields])
