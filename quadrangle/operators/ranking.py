"""Ranking by value without sorting whole groups in one task.

A window ordered over every row of a group puts the group into one task, so a
hot group (one course with a third of all rows) becomes the straggler. Both
ranks here depend only on the *distinct* values of a group and how often each
occurs, so they are computed over that much smaller table and joined back on
(group, value). The join key includes the value, which spreads a hot group.

The distinct values are ranked by a distributed prefix sum: the table is range-partitioned
by group and value, each partition is summed, and the small table of partition sums gives
every partition its offset. No group's values need to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.session import checkpointed

def _join_back(df: DataFrame, ranked: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    left, right = df.alias("_l"), ranked.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return left.join(right, cond, "inner").select("_l.*", F.col(f"_r.{out}"))


def _prefix(values: DataFrame, by: Sequence[str], value: str, weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the group with a larger value (NULL smallest).

    ``values`` holds one row per group and distinct value.
    """
    order = F.col(value).desc_nulls_last()
    ranged = checkpointed(values.repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", *by).agg(F.sum(weight).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0))))
    inside = (Window.partitionBy("_part", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (_join_back(summed, offsets, ["_part", *by], "_offset")
            .withColumn(out, F.col("_offset") + F.col("_inside")).drop("_part", "_offset", "_inside"))


def dense_rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Dense rank of ``value`` within ``by``: highest first, ties share, no gaps, NULL last.

    NULL group keys form one group; NULL values share the last rank.
    """
    keys = [*by, value]
    ones = df.select(*keys).distinct().withColumn("_n", F.lit(1))
    ranked = _prefix(ones, by, value, "_n", "_larger").withColumn(out, (F.col("_larger") + 1).cast("int"))
    return _join_back(df, ranked, keys, out)


def rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Rank with gaps: 1 plus the number of rows of the group with a larger value.

    Equal values share a rank and the next rank skips; NULL values rank after all others.
    """
    keys = [*by, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _prefix(counts, by, value, "_n", "_larger").withColumn(out, (F.col("_larger") + 1).cast("int"))
    return _join_back(df, ranked, keys, out)
