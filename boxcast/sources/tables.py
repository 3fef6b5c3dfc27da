"""Table input and output by file suffix.

Parquet is the working format; CSV is accepted on both sides because raw box
scores usually arrive as CSV exports. Any other suffix is an error rather
than a silent guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet dataset under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet or CSV table chosen by the path's suffix.

    CSV is read with a header row; types are inferred unless ``schema`` is
    given (pass one at scale so the file is not scanned twice).
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        return spark.read.parquet(path)
    if lower.endswith(".csv"):
        reader = spark.read.option("header", True).option("escape", '"')
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    raise ValueError(f"unsupported table format: {path}")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet or CSV, replacing earlier output."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        df.write.mode("overwrite").parquet(path)
    elif lower.endswith(".csv"):
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unsupported table format: {path}")
