"""Appends to several tables that all stay or all go."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The Hadoop setting that Spark's writers begin the names of their files with.
FILE_PREFIX = "mapreduce.output.basename"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


@contextmanager
def all_or_none(spark: SparkSession, folders: list[str]) -> Iterator[None]:
    """Remove what the block has appended to ``folders`` if it raises.

    Each block gives its files a prefix of their own, so that only these are removed, whoever
    else writes to the same tables. A process that dies inside the block removes nothing.
    """
    prefix, before = f"part-{uuid.uuid4().hex}", spark.conf.get(FILE_PREFIX, None)
    spark.conf.set(FILE_PREFIX, prefix)
    try:
        yield
    except BaseException:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            store = path.getFileSystem(spark._jsc.hadoopConfiguration())
            for found in store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, f"{prefix}*")) or []:
                store.delete(found.getPath(), False)
            spark.catalog.refreshByPath(folder)
        raise
    finally:
        if before is None:
            spark.conf.unset(FILE_PREFIX)
        else:
            spark.conf.set(FILE_PREFIX, before)
