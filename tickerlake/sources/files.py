"""File sources and sinks: Parquet and CSV, with explicit, round-trip-safe
CSV options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options under which every value survives a write and a read: a
# dedicated NULL marker keeps NULL apart from '' (written as a quoted empty
# field), no whitespace is trimmed, and quoted newlines are read as part of
# the value.
CSV_NULL = "\\N"
_CSV_COMMON = {
    "header": "true",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet as stored: every row and column, stored types."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet to ``path`` in the caller's save mode (path used as given)."""
    df.write.mode(mode).parquet(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write CSV with a header that reads back to exactly the same rows with
    ``csv_scan`` and the table's schema. A text that starts with a backslash
    gets another in front, so that none is taken for the NULL marker."""
    df = df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    writer = df.write.mode(mode).options(**_CSV_COMMON).option("quoteAll", "false")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header. With ``schema`` the header must match the
    declared columns (a drifted header fails the read); without it, types
    are inferred from the values."""
    reader = spark.read.options(**_CSV_COMMON).option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.substr(F.col(f.name), F.lit(2))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def rows_source(spark: SparkSession, rows: list, schema: T.StructType | str | None = None) -> DataFrame:
    """A table from rows held by the caller: strings become one ``value``
    column, records follow ``schema``."""
    if rows and isinstance(rows[0], str) and schema is None:
        return spark.createDataFrame([(r,) for r in rows], "value string")
    return spark.createDataFrame(rows, schema)
