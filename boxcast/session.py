"""Spark session helpers shared by the jobs and tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "boxcast") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so shuffle partition counts and join strategies adapt at run
    time, skew-join splitting is on for hot keys, and the UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BOXCAST_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    Jobs that cut lineage write there (never to a machine-local folder), and
    register it with the SparkContext so ``DataFrame.checkpoint`` and MLlib
    tree checkpointing can use it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path
