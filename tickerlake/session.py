"""Session-level settings: where durable intermediate data goes.

The library never invents a machine-local folder. Lineage cuts and job
workspaces live under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir`` (or one already set on the SparkContext); when
neither is set, under the session's warehouse directory. A lake root for
written tables may be given as ``tickerlake.lake.root``; it defaults to a
folder under the checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "tickerlake.lake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, set on the context if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: fall back to the session's warehouse, the other folder a
        # deployment must make reachable from every executor.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_tickerlake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the lake root for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{lake_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory so that later
    stages neither recompute it nor see it change (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def set_aside(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` to a new folder of the shared workspace, for several steps to read.

    Steps read only the columns they need, in pieces that don't depend on how ``df`` was
    partitioned. Returns the stored rows, and a function that deletes them."""
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)

    def delete() -> None:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    return spark.read.schema(df.schema).parquet(path), delete


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
