"""Loading operators: first-wins de-duplication and surrogate ids.

Spark tables have no unique index or identity column, so the staging
constraints are operators here:

* ``key_winners`` / ``first_wins``: among rows sharing a unique key, the
  first in arrival order wins, unless a stored row already holds the key.
  Keys with a NULL part never collide. Implemented as one aggregation whose
  partial step runs map-side, so a hot key is combined before the shuffle.
* ``number_rows``: dense numbers in a global order without sending the data
  through one partition: rows are range-partitioned and sorted, materialised
  in the shared checkpoint folder, counted per partition, and offset by the
  running count of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage

_RANK = "__rank"


def drop_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one row of each group of rows equal on ``columns`` (replayed
    copies). Partial aggregation merges copies before the shuffle."""
    return df.dropDuplicates(list(columns))


def with_keys_of(stored: DataFrame, candidates: DataFrame, keys: Sequence[str], most: int = 500_000) -> DataFrame:
    """Rows of ``stored`` that a candidate can collide with.

    The candidates' keys are counted first. Up to ``most`` of them are sent to all executors, where they
    filter the stored rows as these are read, so a load shuffles what concerns it and not the whole table.
    Beyond that all stored rows are returned.
    """
    wanted = cut_lineage(candidates.select(*keys).where(_all_not_null(keys)).distinct())
    if wanted.count() > most:
        return stored
    return stored.join(F.broadcast(wanted), list(keys), "left_semi")


def key_winners(
    candidates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stored: DataFrame | None = None,
    stored_payload: Sequence[str] = (),
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per non-NULL key: the winner's order columns and payload.

    ``candidates`` and ``stored`` both carry the key columns (already under
    the comparison collation). A stored row beats every candidate; among
    candidates the lowest ``order`` tuple wins. The result has the key
    columns, ``stored`` (true when a stored row holds the key), the winner's
    ``order`` columns (NULL when stored), the candidate ``payload`` and the
    ``stored_payload`` columns of the stored holder.
    """
    keyed = candidates.where(_all_not_null(keys))
    fields = (
        [F.lit(1).alias(_RANK)]
        + [F.col(o).alias(o) for o in order]
        + [F.col(p).alias(p) for p in payload]
        + [F.lit(None).alias("__s_" + p) for p in stored_payload]
    )
    rows = keyed.select(*keys, F.struct(*fields).alias("__w"))
    if stored is not None:
        template = {f.name: f.dataType for f in keyed.schema.fields}
        sfields = (
            [F.lit(0).alias(_RANK)]
            + [F.lit(None).cast(template[o]).alias(o) for o in order]
            + [F.lit(None).cast(template[p]).alias(p) for p in payload]
            + [F.col(p).alias("__s_" + p) for p in stored_payload]
        )
        srows = stored.where(_all_not_null(keys)).select(*keys, F.struct(*sfields).alias("__w"))
        rows = rows.unionByName(srows)
    best = rows.groupBy(*keys).agg(F.min("__w").alias("__w"))
    return best.select(
        *keys,
        (F.col("__w." + _RANK) == 0).alias("stored"),
        *[F.col("__w." + o).alias(o) for o in order],
        *[F.col("__w." + p).alias(p) for p in payload],
        *[F.col("__w.__s_" + p).alias(p) for p in stored_payload],
    )


def first_wins(
    candidates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Candidate rows that a first-wins unique key accepts.

    A candidate is accepted when no stored row and no earlier candidate (by
    ``order``) has the same key. Rows with a NULL key part never collide and
    are all accepted; exact copies (equal ``order``) count once. Returns
    the accepted candidates with their original columns.

    One aggregation does all of it: rows with a NULL key part are grouped
    by their own ``order`` values instead, so they only meet their copies.
    """
    payload = [c for c in candidates.columns if c not in keys and c not in order]
    own = F.when(~_all_not_null(keys), F.struct(*[F.col(o) for o in order]))
    fields = (
        [F.lit(1).alias(_RANK)]
        + [F.col(o).alias(o) for o in order]
        + [F.col(p).alias(p) for p in payload]
    )
    rows = candidates.select(*keys, own.alias("__own"), F.struct(*fields).alias("__w"))
    if stored is not None:
        template = {f.name: f.dataType for f in candidates.schema.fields}
        sfields = (
            [F.lit(0).alias(_RANK)]
            + [F.lit(None).cast(template[o]).alias(o) for o in order]
            + [F.lit(None).cast(template[p]).alias(p) for p in payload]
        )
        own_type = rows.schema["__own"].dataType
        srows = stored.where(_all_not_null(keys)).select(
            *keys, F.lit(None).cast(own_type).alias("__own"), F.struct(*sfields).alias("__w"))
        rows = rows.unionByName(srows)
    best = rows.groupBy(*keys, "__own").agg(F.min("__w").alias("__w")).where(F.col("__w." + _RANK) == 1)
    return best.select(
        *[(F.col("__w." + c) if c not in keys else F.col(c)).alias(c) for c in candidates.columns]
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: ``start + 1``, ``start + 2``, ... following ``order``.

    ``order`` must be unique per row. The rows are range-partitioned on
    ``order`` so each partition holds a contiguous slice, materialised so the
    partition layout is stable, then numbered as the count of all earlier
    partitions plus the position within the partition. Only one row per
    partition (its count) is ever gathered.
    """
    cols = [F.col(o) for o in order]
    ranged = cut_lineage(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    tagged = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per partition of ``ranged``: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), on="__pid", how="inner")
    return numbered.withColumn(name, F.lit(start) + F.col("__off") + F.col("__idx") + F.lit(1)).drop(
        "__pid", "__idx", "__off"
    )


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Greatest value of an integer column, ``default`` for an empty table."""
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
