"""As-of lookup: for each left row, the last right row at or before it.

Spark has no as-of join. This one is a union of both sides ordered by the
as-of key inside each ``by`` group, carrying the last right row forward
with ``last(..., ignorenulls=True)``. To keep every window group bounded
by calendar span rather than by data volume, callers first collapse the
right side to one row per (``by``, day) and the left side to its distinct
(``by``, key) pairs, then join results back on those pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_last(
    left: DataFrame,
    right: DataFrame,
    by: str,
    key: str,
    payload: Sequence[str],
) -> DataFrame:
    """For each ``(by, key)`` row of ``left``, the ``payload`` of the
    ``right`` row with the same ``by`` and the greatest ``key`` not after it
    (a right row with an equal key counts). ``right`` must hold at most one
    row per ``(by, key)``; unmatched left rows get NULLs."""
    r = right.select(
        F.col(by), F.col(key), F.lit(0).alias("__side"),
        F.struct(*[F.col(p) for p in payload]).alias("__r"),
    )
    left_keys = left.select(by, key).distinct()
    l_rows = left_keys.select(
        F.col(by), F.col(key), F.lit(1).alias("__side"),
        F.lit(None).cast(r.schema["__r"].dataType).alias("__r"),
    )
    w = (
        Window.partitionBy(by)
        .orderBy(F.col(key), F.col("__side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = r.unionByName(l_rows).withColumn("__last", F.last("__r", ignorenulls=True).over(w))
    found = carried.where(F.col("__side") == 1).select(
        by, key, *[F.col("__last." + p).alias(p) for p in payload]
    )
    return left.join(found, on=[by, key], how="left")
