"""Consecutive id assignment without a single-partition window.

A global ``row_number`` sorts every row in one task, and
``monotonically_increasing_id`` leaves gaps. Here the input is staged once in
the shared folder (so an expensive input plan runs once), the rows that need
ids are checkpointed (so recomputation cannot reshuffle them), counted per
partition (a table with one row per partition), and numbered as partition
offset plus position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.session import checkpointed, staged


def assign_ids(df: DataFrame, id_col: str = "id", existing_ids: DataFrame | None = None) -> DataFrame:
    """Keep given ids; give NULL-id rows ``M+1 .. M+k`` with no gaps or repeats.

    ``M`` is the largest id in ``df`` and in ``existing_ids`` (first column), or 0.
    Which NULL-id row gets which new id depends on the partitioning.
    """
    df = staged(df, "ids-input")
    highest = df.agg(F.max(id_col).alias("m"))
    if existing_ids is not None:
        first = existing_ids.columns[0]
        highest = highest.unionByName(existing_ids.agg(F.max(first).alias("m")))
    top = highest.agg(F.coalesce(F.max("m"), F.lit(0)).cast("bigint").alias("m")).first()["m"]

    given = df.filter(F.col(id_col).isNotNull())
    missing = checkpointed(df.filter(F.col(id_col).isNull())
                           .withColumn("_part", F.spark_partition_id())
                           .withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id = partition index << 33 | position in partition
    missing = missing.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = missing.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per input partition: a bounded table, safe to broadcast
    numbered = (missing.join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (F.lit(top) + F.col("_offset") + F.col("_pos") + 1)
                            .cast(df.schema[id_col].dataType))
                .select(*df.columns))
    return given.unionByName(numbered)
