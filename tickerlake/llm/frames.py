"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import new_workspace

_working: ContextVar[list[str] | None] = ContextVar("working folders", default=None)


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder of the shared workspace; inside ``finished`` it lasts until that ends."""
    path = new_workspace(spark, name)
    if (folders := _working.get()) is not None:
        folders.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared workspace
    and read it back: later steps neither repeat its work nor see it change."""
    path = f"{working_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then delete all tables that were stored on the way."""
    folders: list[str] = []
    before = _working.set(folders)
    try:
        result = build()
        _working.reset(before)
        return stored(result, name)
    finally:
        if _working.get() is folders:
            _working.reset(before)
        for path in folders:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """Store ``df`` with a number of its own for each row, in the column ``name``.

    Numbers follow the column ``order``, nulls last; they are unique but have gaps.
    """
    keys = [F.col(order).asc_nulls_last(), F.col(name)]
    placed = df.withColumn(name, F.monotonically_increasing_id())
    return stored(placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        name, F.monotonically_increasing_id()), "numbered")


def map_rows(
    df: DataFrame, function: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``function`` to the batches of each partition.

    It gets an iterator of ``{column: list of values}``, or of the Arrow array for
    columns that hold arrays, and yields one tuple of
    columns (lists or arrays) for each batch of results, in the order of ``schema``.
    """
    types = _arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ({f.name: b.column(f.name) if pa.types.is_list(f.type) else b.column(f.name).to_pylist()
                    for f in b.schema} for b in batches)
        for result in function(columns):
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, type=t.type) for v, t in zip(result, types, strict=True)], schema=types)

    return df.mapInArrow(run, schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def texts(docs: DataFrame, *extra: str | Column, text: str = "text") -> DataFrame:
    """``extra`` columns and the text as UTF-8 bytes, in a column named ``text``."""
    return docs.select(*extra, F.col(text).cast("binary").alias("text"))
