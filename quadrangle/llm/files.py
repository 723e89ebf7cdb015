"""Binary record files through Spark's own writers and readers.

The text writer puts each row's bytes into the file as they are, followed by a separator,
on any file system that Spark knows and with its commit protocol: files of a lost or
repeated task never show. A format whose separator is valid between records thus needs
no file access of its own on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, path: str, separator: str, compression: str = "none") -> None:
    """Write the single binary column of ``records``, one file per partition, in row order."""
    (records.select(F.col(records.columns[0]).cast("string"))
     .write.option("lineSep", separator).option("compression", compression).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``path`` and ``content``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content"))
