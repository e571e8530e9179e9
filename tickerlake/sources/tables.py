"""Tables made of folders that appear whole or not at all.

Spark writes rows into a hidden folder beside the place they are meant for, and a
rename puts it there. A folder with its final name is therefore complete, and a write
that was stopped leaves nothing that readers see. Two kinds of table are built on this:

* A table that grows has one folder ``load=<name>`` for each load, read together as an
  ordinary partitioned Parquet table. A load that is there already is not written again, so
  a restarted job can repeat it.
* A table that is replaced has one folder for each version and a name in the catalog.
  Moving the name's location to the new version is a single change of metadata: readers
  get the old rows or the new ones.

On object stores a rename copies files and is not atomic; use a table format with its own commits there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources import fs

LOAD = "load"

# Type changes a replacement may make without losing values.
_WIDENINGS = {
    ("byte", "short"), ("byte", "integer"), ("byte", "long"), ("short", "integer"),
    ("short", "long"), ("integer", "long"), ("float", "double"), ("byte", "double"),
    ("short", "double"), ("integer", "double"),
}


class SchemaConflict(TypeError):
    """A write would change a column's type in a way that can lose values."""


def write_once(df: DataFrame, path: str, table_format: str = "parquet") -> None:
    """Write ``df`` to the folder ``path``, unless an earlier write has completed it."""
    if fs.exists(df.sparkSession, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex[:8]}"
    df.write.format(table_format).save(attempt)
    fs.move(df.sparkSession, attempt, path)


# -- tables that grow --------------------------------------------------------------------
def load_path(table: str, load: str) -> str:
    return f"{table}/{LOAD}={load}"


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of all loads, with the name of each row's load in the last column."""
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    if not any(name.startswith(f"{LOAD}=") for name in fs.list_names(spark, table)):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


# -- tables that are replaced --------------------------------------------------------------
def merged_schema(old: T.StructType | None, new: T.StructType) -> T.StructType:
    """Old columns first (type widened when allowed), then new ones, all nullable."""
    if old is None:
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in new.fields])
    new_fields = {f.name: f for f in new.fields}
    out = []
    for f in old.fields:
        nf = new_fields.get(f.name)
        if nf is None or nf.dataType == f.dataType:
            out.append(T.StructField(f.name, f.dataType, True))
        elif (f.dataType.typeName(), nf.dataType.typeName()) in _WIDENINGS:
            out.append(T.StructField(f.name, nf.dataType, True))
        elif (nf.dataType.typeName(), f.dataType.typeName()) in _WIDENINGS:
            out.append(T.StructField(f.name, f.dataType, True))
        else:
            raise SchemaConflict(
                f"column {f.name!r}: {f.dataType.simpleString()} cannot become {nf.dataType.simpleString()}"
            )
    old_names = {f.name for f in old.fields}
    out.extend(T.StructField(f.name, f.dataType, True) for f in new.fields if f.name not in old_names)
    return T.StructType(out)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, NULL where absent."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


class CatalogTable:
    """A table known by ``name`` (``database.table``) whose versions lie in ``folder``.

    A name that points elsewhere counts as a table not written yet; the first version takes the name over.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, table_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")
        self.format = table_format

    def version(self) -> str | None:
        """Name of the current version, None for a table not written yet."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        parent, _, version = details["data_type"].rstrip("/").rpartition("/")
        return version if fs.same(self.spark, parent, self.folder) else None

    def exists(self) -> bool:
        return self.version() is not None

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"table {self.name} has no version in {self.folder}")
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, version: str | None = None) -> DataFrame:
        """Replace all rows by those of ``df``; old columns stay, NULL where absent, new ones are added.

        A ``version`` that was completed before is not written again. Returns the new contents."""
        current = self.version()
        schema = merged_schema(None if current is None else self.read().schema, df.schema)
        version = version or uuid.uuid4().hex
        write_once(conform_to(df, schema), f"{self.folder}/{version}", self.format)
        return self.switch(version, schema)

    def switch(self, version: str, schema: T.StructType) -> DataFrame:
        """Make a complete version the current one."""
        old = [] if self.version() is None else self.spark.table(self.name).schema.fields
        path = f"{self.folder}/{version}"
        if old and schema.fields[:len(old)] == old:
            if added := schema.fields[len(old):]:
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)
        else:  # the first version, or one with a wider type, which a table can't be altered to
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.partition('.')[0]}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.catalog.createTable(self.name, path=path, source=self.format, schema=schema)
        return self.spark.table(self.name)
