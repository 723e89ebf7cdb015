"""Connected components of a graph given as an edge table, without collecting any of it.

Each round points every node's larger neighbours, then its smaller ones, at the smallest
node it sees, until the edges are stars around the smallest node of each component. A node
with very many neighbours is one row of a pre-aggregated minimum, joined back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.session import discard, work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (two id columns).

    Loops and repeated edges are harmless; rows with a NULL end are ignored. Each round is
    written to the shared folder, and the one before it is removed.
    """
    spark = edges.sparkSession
    links = (edges.toDF("a", "b").where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    old, state = None, None
    while True:
        path = work_dir(spark, "component-links")
        links.write.parquet(path)
        links = spark.read.schema("a bigint, b bigint").parquet(path)
        if old:
            discard(spark, old)
        # the edges have settled once a round leaves them as they were
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        old, state = path, now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")).select("e.b", "e.m")
        links = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
