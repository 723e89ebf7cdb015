"""Walks over the prerequisite graph as iterated joins.

Edges are distinct (course_id, prerequisite_id) pairs. The closure is found by
path doubling: each round joins the table of known pairs with itself, so after
round k every pair joined by a path of at most 2^k edges is known, and a chain
of length L needs about log2(L) rounds rather than L. Chain depths and cycles
need no pairs: edges to courses without open edges are peeled off round by
round, and what is left leads into a cycle. Each round is written to the shared
working folder and read back, which bounds the lineage by one round and lets a
lost executor recompute only that round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quadrangle.session import discard, staged, work_dir


def prerequisite_edges(courses: DataFrame) -> DataFrame:
    return (courses.filter(F.col("course_id").isNotNull() & F.col("prerequisite_id").isNotNull())
            .select(F.col("course_id").alias("src"), F.col("prerequisite_id").alias("dst"))
            .distinct())


def _write_round(pairs: DataFrame, path: str) -> tuple[int, int]:
    tally = Observation("round")
    pairs.observe(tally, F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum("steps"), F.lit(0)).alias("total")).write.parquet(path)
    return tally.get["n"], tally.get["total"]


def closure(edges: DataFrame) -> DataFrame:
    """(src, dst, steps): every pair joined by a path, with the fewest edges."""
    spark = edges.sparkSession
    folder = work_dir(spark, "closure")
    path = f"{folder}/round=0"
    seen = _write_round(edges.select("src", "dst", F.lit(1).alias("steps")), path)
    for rnd in itertools.count(1):
        known = spark.read.parquet(path)
        a, b = known.alias("a"), known.alias("b")
        longer = (a.join(b, F.col("a.dst") == F.col("b.src"))
                  .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"),
                          (F.col("a.steps") + F.col("b.steps")).alias("steps")))
        merged = known.unionByName(longer).groupBy("src", "dst").agg(F.min("steps").alias("steps"))
        path = f"{folder}/round={rnd}"
        now = _write_round(merged, path)
        if now == seen:
            break
        seen = now
    return spark.read.parquet(path)


def peeled(edges: DataFrame) -> DataFrame:
    """(src, dst, steps): the longest walk that starts with each edge; NULL if it can go on forever.

    An edge is closed once its end has no open edges, which takes as many rounds as the
    longest chain has edges. Every round reads only the edges still open.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "peeled")
    columns = f"src {edges.schema['src'].dataType.simpleString()}, dst {edges.schema['dst'].dataType.simpleString()}"
    rows, n_open = edges.select("src", "dst"), None
    for steps in itertools.count(1):
        going_on = rows.select(F.col("src").alias("_next")).distinct()
        path, tally = f"{folder}/steps={steps}", Observation("open edges")
        (rows.join(going_on, F.col("dst") == F.col("_next"), "left")
         .select("src", "dst", F.col("_next").isNotNull().alias("open"))
         .observe(tally, F.count(F.when(F.col("open"), 1)).alias("n"))
         .write.partitionBy("open").parquet(path))
        seen, n_open = n_open, tally.get["n"]
        if n_open:
            rows = spark.read.schema(columns).parquet(f"{path}/open=true")
        if n_open in (0, seen):
            break
    closed = (spark.read.schema(f"{columns}, steps int, open boolean").parquet(folder)
              .filter(~F.col("open")).select("src", "dst", "steps"))
    return closed.unionByName(rows.select("src", "dst", F.lit(None).cast("int").alias("steps"))) if n_open else closed


def cycle_members(reach: DataFrame) -> DataFrame:
    """Courses that reach themselves, with their shortest cycle length."""
    return reach.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("course_id"), F.col("steps").alias("cycle_length"))


def longest_chain(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(course_id, depth): longest edge count below each node; NULL if a cycle is reachable.

    Targets that are not nodes end a chain. Nodes without edges have depth 0.
    """
    longest = peeled(edges).groupBy("src").agg(
        F.when(F.count("steps") == F.count(F.lit(1)), F.max("steps")).alias("_depth"))
    return (nodes.join(longest, nodes.course_id == longest.src, "left")
            .select("course_id", F.when(F.col("src").isNull(), 0).otherwise(F.col("_depth")).cast("int").alias("depth")))


def _union(sketch: str) -> Column:
    """All sketches as one; NULL if there are none, as an empty one would have another precision."""
    return F.when(F.count(sketch) > 0, F.hll_union_agg(sketch)).alias(sketch)


def _spread_sketches(edges: DataFrame, sketches: DataFrame) -> DataFrame:
    """``gathered_sketches`` where cycles leave no order.

    Joining a sketch twice changes nothing, so cycles and many paths are harmless. A round hands on
    only what the last one changed, and the rounds end when no count grows.
    """
    spark, names = sketches.sparkSession, [c for c in sketches.columns if c != "node"]
    size = sum((F.coalesce(F.hll_sketch_estimate(c), F.lit(0)) for c in names), F.lit(0)).alias("size")
    old, path = None, work_dir(spark, "sketches")
    state = sketches.select("*", size, F.lit(True).alias("grown"))
    while True:
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        if old:
            discard(spark, old)
        if not state.filter("grown").limit(1).count():
            return state.select("node", *names)
        kept = edges.join(state.select(F.col("node").alias("dst")), "dst", "left_semi")
        sent = kept.join(state.filter("grown"), F.col("src") == F.col("node")).select(
            F.col("dst").alias("node"), *names, F.lit(None).cast("bigint").alias("size"))
        merged = state.select("node", *names, "size").unionByName(sent).groupBy("node").agg(
            *[_union(c) for c in names], F.max("size").alias("before"))
        state = merged.withColumn("size", size).select("node", *names, "size", F.expr("size > before").alias("grown"))
        old, path = path, work_dir(spark, "sketches")


def gathered_sketches(edges: DataFrame, sketches: DataFrame) -> DataFrame:
    """``sketches`` (``node`` and distinct-count sketches) joined with those of all nodes that lead to each.

    An edge hands what its ``src`` has gathered to its ``dst``. No pairs are written: a sketch has
    the same size however much it stands for. A node hands on once all that lead to it have done so,
    and then leaves the rounds, so each edge carries one sketch. There are as many rounds as the
    longest path has edges. Nodes in cycles, and those that cycles lead to, follow in
    ``_spread_sketches``. Edges that end at other nodes lead nowhere.
    """
    spark, names = sketches.sparkSession, [c for c in sketches.columns if c != "node"]
    folder, nodes = work_dir(spark, "gathered"), sketches.select("node").distinct()
    links = staged(edges.where("src <> dst").select("src", "dst").distinct()
                   .join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
                   .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst"), "links")
    state, waiting = sketches, links
    for step in itertools.count():
        path, tally = f"{folder}/step={step}", Observation("nodes")
        (state.join(waiting.select(F.col("dst").alias("_dst")).distinct(), F.col("node") == F.col("_dst"), "left")
         .select(*sketches.columns, F.col("_dst").isNotNull().alias("waits"))
         .observe(tally, F.count(F.when(F.col("waits"), 1)).alias("waiting"), F.count(F.lit(1)).alias("n"))
         .write.partitionBy("waits").parquet(path))
        counts = tally.get
        if counts["waiting"] in (0, counts["n"]):
            break
        ready, rest = (spark.read.schema(sketches.schema).parquet(f"{path}/waits={w}") for w in ("false", "true"))
        sent = links.join(ready.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), *names)
        state = rest.unionByName(sent).groupBy("node").agg(*[_union(c) for c in names])
        waiting = links.join(rest.select(F.col("node").alias("src")), "src", "left_semi")
    done = spark.read.schema(sketches.schema).parquet(folder).where("waits = 'false'").select(*sketches.columns)
    if not counts["waiting"]:
        return done
    return done.unionByName(_spread_sketches(waiting, spark.read.schema(sketches.schema).parquet(f"{path}/waits=true"))
                            .select(*sketches.columns))
