"""Where jobs write their tables and models.

Jobs write under a shared output root taken from the session:
``spark.boxcast.outputDir`` if set, else a ``boxcast`` folder inside
``spark.checkpoint.dir``. Both must name storage every executor can reach.
Only a local session, whose executors share the driver's disk, may leave both
unset; it gets a temporary folder for the life of the process.
"""

from __future__ import annotations

import functools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from boxcast.sources.tables import write_table

OUTPUT_CONF = "spark.boxcast.outputDir"


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="boxcast-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: ``spark.checkpoint.dir``, or a temporary one in a local session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return _local_folder()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    return root.rstrip("/") if root else shared_folder(spark) + "/boxcast"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def publish(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under the output root, replacing earlier output, and read it back."""
    path = output_path(spark, f"{name}.parquet")
    write_table(df, path)
    return spark.read.parquet(path)
