"""Labelled samples of bounded size for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows, and never more than twice as many.

    Each row is drawn on its own with a fixed seed, so repeated ids or texts can't leave the sample empty.
    """
    share = size / max(size, rows.count())
    return rows.where(F.rand(7) < share).limit(2 * size)
