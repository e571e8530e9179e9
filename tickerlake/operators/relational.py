"""Relational operators over DataFrames.

Each takes column names as arguments and composes with ``DataFrame.transform``.
Per-key selections are written as aggregations (``max`` of a struct) rather
than windows partitioned by the key, so Spark combines them map-side and one
hot key never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Keep the listed columns in order; a ``(source, alias)`` pair renames."""
    out = []
    for c in columns:
        if isinstance(c, tuple):
            out.append(F.col(c[0]).alias(c[1]))
        else:
            out.append(F.col(c))
    return df.select(*out)


def prepend_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Put a derived column before all existing ones."""
    return df.select(expr.alias(name), *[F.col(c) for c in df.columns])


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Apply a caller's predicate; a NULL outcome drops the row."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(F.coalesce(p, F.lit(False)))


def max_per_key(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Greatest non-NULL ``column`` per key (NULL when all are NULL)."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Merge identical rows; NULLs compare equal."""
    return df.distinct()


def latest_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` holds non-NULL comparison terms (negate a column to prefer its
    lowest value on ties). Implemented as ``max(struct(order, payload))`` so
    the work is combined map-side.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    return agg.select(*[F.col(k) for k in keys], *[F.col("__best." + p).alias(p) for p in payload])


FENCE = "__fence"


def fence(df: DataFrame) -> DataFrame:
    """Make later filters read ``df``'s computed columns instead of
    re-deriving them.

    Catalyst pushes a filter below a projection by substituting each
    referenced column with its defining expression. For costly expressions
    (parsing a JSON body, validating dozens of fields) that repeats the work
    once per reference. A projection holding a nondeterministic column is
    not pushed through, so adding one (the partition id) keeps each
    expression evaluated once per row. Filter with ``fenced_where``, which
    keeps the marker referenced (unreferenced, it would be pruned).
    """
    return df.withColumn(FENCE, F.spark_partition_id())


def fenced_where(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a ``fence``d frame on its computed columns."""
    return df.where(condition & (F.col(FENCE) >= 0)).drop(FENCE)
