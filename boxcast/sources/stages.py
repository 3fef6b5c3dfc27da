"""Materialized stage tables shared by many jobs.

Feature and matchup tables feed dozens of jobs. Building them once, writing
them as Parquet under the output root and reading them back gives every later
job a short plan that starts at a file scan (with column pruning and filter
pushdown), cuts lineage so a lost executor only recomputes from the written
table, and avoids re-deriving hundreds of window columns per job.

Tables are remembered for the life of the Python process as long as the files
of the source folder keep their names, sizes and times; once raw tables change,
the next call builds anew.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.sources.outputs import output_root

_WRITTEN: dict[tuple[str, str, str], tuple[str, str]] = {}


def source_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all files under ``folder``; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(one)).first()))


def stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame], once: bool = False) -> DataFrame:
    """The stage table ``name`` derived from ``folder``, written once and then read back.

    A job that reads the table only ``once`` gets it as a plan if no other job
    has written it yet: Spark then computes just the columns the job needs.
    """
    root = output_root(spark)
    key = (root, folder.rstrip("/"), name)
    state = source_state(spark, folder)
    known, path = _WRITTEN.get(key, ("", ""))
    if known != state:
        if once:
            return build()
        path = f"{root}/stages/{name}-{uuid.uuid4().hex[:12]}.parquet"
        build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = (state, path)
    return spark.read.parquet(path)


def artifact(spark: SparkSession, folder: str, name: str, build: Callable[[str], None]) -> str:
    """Folder of the artifact ``name`` (saved models, prediction tables) derived from ``folder``.

    ``build(path)`` writes the artifact under ``path`` the first time it is
    asked for; later calls reuse it until the raw tables change. Requires an output
    root, since artifacts must live on storage every executor can reach.
    """
    root = output_root(spark)
    key = (root, folder.rstrip("/"), "artifact:" + name)
    state = source_state(spark, folder)
    known, path = _WRITTEN.get(key, ("", ""))
    if known != state:
        path = f"{root}/artifacts/{name}-{uuid.uuid4().hex[:12]}"
        build(path)
        _WRITTEN[key] = (state, path)
    return path
