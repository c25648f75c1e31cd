"""Table readers: any data source by format name, and CSV with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Read any data source by format name and options, unchanged."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_csv_inferred(spark: SparkSession, path: str, partitions: int = 0,
                      sep: str = ",", schema: StructType | None = None) -> DataFrame:
    """Read delimited text with a header row; column types inferred from the values.

    Passing ``schema`` skips the extra inference pass over the data, which
    matters on large inputs.  ``partitions > 0`` coalesces the result (no shuffle).
    """
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if partitions > 0:
        df = df.coalesce(partitions)
    return df
