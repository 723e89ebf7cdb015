"""Keyed updates and upserts as joins that produce a new snapshot.

Parquet files are immutable, so an update is a left join of the target to
the winning change per key, choosing the new value where a change matched
(a match flag, not ``coalesce``, so a value can be set to NULL). Winners are
picked with one aggregation per key; the target is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.session import staged


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: str,
                   values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the ``values`` of the change with the largest ``order``.

    ``max`` over a struct led by the order column keeps the whole winning row,
    so the choice is one partial aggregation, never a sort of a whole group.
    """
    present = changes
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).alias("_w")
    return present.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{v}").alias(v)
                                                            for v in values])


def update_by_key(target: DataFrame, winners: DataFrame, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Every target row matching a winner's key takes the winner's ``values``.

    Unmatched rows keep theirs; row count and column order are unchanged.
    """
    w = winners.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                       *[F.col(v).alias(f"_v_{v}") for v in values],
                       F.lit(True).alias("_matched"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_k_{k}")
        cond = c if cond is None else cond & c
    joined = target.join(w, cond, "left")
    cols = [F.when(F.col("_matched"), F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c)
            if c in values else F.col(c) for c in target.columns]
    return joined.select(*cols)


def upsert(target: DataFrame, winners: DataFrame, keys: Sequence[str], values: Sequence[str],
           inserted: Sequence[str] = ()) -> DataFrame:
    """``update_by_key``, plus one inserted row per winner whose key is not in the target.

    One full outer join does both. Inserted rows also take the winner's ``inserted``
    columns, which matched rows keep; other columns of an inserted row are NULL.
    """
    given = winners.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[F.col(v).alias(f"_v_{v}") for v in (*values, *inserted)],
                           F.lit(True).alias("_matched"))
    same = reduce(and_, [F.col(k) == F.col(f"_k_{k}") for k in keys])
    old = F.col("_old").isNotNull()

    def merged(name: str) -> Column:
        if name in keys:
            value = F.when(old, F.col(name)).otherwise(F.col(f"_k_{name}"))
        elif name in values:
            value = F.when(F.col("_matched"), F.col(f"_v_{name}")).otherwise(F.col(name))
        elif name in inserted:
            value = F.when(old, F.col(name)).otherwise(F.col(f"_v_{name}"))
        else:
            value = F.col(name)
        return value.cast(target.schema[name].dataType).alias(name)

    return (target.withColumn("_old", F.lit(True)).join(given, same, "full_outer")
            .select(*[merged(c) for c in target.columns]))


#: Name of the column that holds a row's part in a table written by key.
PART = "key_part"


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias(PART)


def write_by_key(rows: DataFrame, folder: str, keys: Sequence[str], parts: int = 256) -> None:
    """Write a table in ``parts`` folders by hash of its keys, for ``update_written``."""
    (rows.select("*", _part(keys, parts)).repartition(PART)
     .write.mode("overwrite").partitionBy(PART).parquet(folder))


def update_written(folder: str, winners: DataFrame, keys: Sequence[str], values: Sequence[str],
                   parts: int = 256) -> list[int]:
    """``update_by_key`` for a table of ``write_by_key``: only parts with a winner's key are read and written.

    ``parts`` must be as given when the table was written. New parts replace the old ones when all
    are complete; the files of all other parts stay as they are. Returns the parts written.
    """
    spark = winners.sparkSession
    touched = sorted(r[0] for r in winners.select(_part(keys, parts)).distinct().collect())
    if touched:
        table = spark.read.parquet(folder)
        rows = update_by_key(table.filter(F.col(PART).isin(touched)), winners, keys, values)
        # written aside first: Spark doesn't replace files that the same plan reads
        (staged(rows, "updated-parts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(folder))
    return touched
