"""Reading raw campus tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrangle.sources.schemas import RAW


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table under ``root`` with its declared schema.

    The explicit schema skips inference and lets the Parquet scan prune
    columns and push filters down.
    """
    return spark.read.schema(RAW[name]).parquet(table_path(root, name))
