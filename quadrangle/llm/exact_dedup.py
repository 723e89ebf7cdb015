"""Exact duplicates of whole texts, found by naming blocks instead of trusting a digest.

Texts are cut into blocks of a fixed number of bytes. The distinct blocks are sorted
and numbered, so two blocks have one name exactly when they are the same bytes. Names
of adjacent blocks are then paired, and the distinct pairs numbered in turn, until each
text has a single name. Two texts of equally many blocks share it only if they are equal.

A 64-bit digest decides where blocks meet, so a text crosses the network once. Different
blocks with one digest are told apart by their bytes, which keeps the names collision-free.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.session import staged

BLOCK_BYTES = 8192


def _numbered(keys: DataFrame, *order: str) -> DataFrame:
    """``keys`` with a distinct integer ``name`` for every row, given in sorted order per task.

    Written once, so that no later read can number the rows differently.
    """
    rows = keys.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())
    return staged(rows, "block-names")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                 digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (largest ``doc_id`` among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. A NULL text counts as empty, and all empty texts are
    equal. Rows that repeat a ``doc_id`` each count in ``group_size`` and get a row of
    their own; all rows of the kept ``doc_id`` with that text say ``kept``. A NULL
    ``doc_id`` is kept only if its group has no other. Other columns are ignored.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("data") / block_bytes).cast("int"))
    cut = F.transform(F.sequence(F.lit(0), F.col("n") - 1),
                      lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))
    texts = docs.select("doc_id", data.alias("data")).withColumn("n", n_blocks)

    # Distinct blocks: copies are combined before the shuffle; `rivals` has more than one
    # entry only where different blocks have the same digest.
    distinct = (texts.select(F.explode(cut).alias("block"))
                .groupBy(digest(F.col("block")).alias("digest"))
                .agg(F.sort_array(F.collect_set("block")).alias("rivals"))
                .select("digest", F.size("rivals").alias("n_rivals"),
                        F.posexplode(F.when(F.size("rivals") > 1, F.col("rivals"))
                                     .otherwise(F.array(F.lit(None).cast("binary"))))
                        .alias("rival", "block")))
    names = _numbered(distinct, "digest", "rival")
    clashes = staged(names.filter("n_rivals > 1").select("digest", "rival", "block"), "block-clashes")

    # Only digests leave the scan from here on; `clashes` is as good as always empty.
    blocks = (texts.withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", "n", F.sha2("data", 256).alias("text_sha256"),
                      F.posexplode(cut).alias("pos", "block"))
              .withColumn("digest", digest(F.col("block"))).alias("b")
              .join(clashes.alias("c"), F.expr("b.digest = c.digest AND b.block = c.block"), "left")
              .select("row", "doc_id", "n", "pos", "b.digest",
                      F.when(F.col("pos") == 0, F.col("text_sha256")).alias("text_sha256"),
                      F.coalesce("rival", F.lit(0)).alias("rival")))
    blocks = staged(blocks, "text-blocks")
    level = blocks.join(names.select("digest", "rival", "name"), ["digest", "rival"]).select(
        "row", "n", "pos", "name")

    # Pair adjacent names until one is left; a text is done after ceil(log2(blocks)) rounds.
    longest = blocks.agg(F.max("n")).first()[0] or 1
    done, rounds = level.filter("n = 1").select("row", F.lit(0).alias("round"), "name"), 0
    level = level.filter("n > 1")
    while longest > 1:
        rounds, longest = rounds + 1, (longest + 1) // 2
        pairs = staged(level.groupBy("row", F.expr("CAST((n + 1) DIV 2 AS INT)").alias("n"),
                                     F.expr("CAST(pos DIV 2 AS INT)").alias("pos"))
                       .agg(F.max(F.expr("IF(pos % 2 = 0, name, NULL)")).alias("left"),
                            F.coalesce(F.max(F.expr("IF(pos % 2 = 1, name, NULL)")), F.lit(-1))
                            .alias("right")), "name-pairs")
        names = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        level = pairs.join(names, ["left", "right"]).select("row", "n", "pos", "name")
        done = done.unionByName(level.filter("n = 1").select("row", F.lit(rounds).alias("round"), "name"))
        level = level.filter("n > 1")

    rows = staged(blocks.filter("pos = 0").select("row", "doc_id", "text_sha256").join(done, "row"),
                  "named-texts")
    groups = rows.groupBy("round", "name").agg(F.max("doc_id").alias("keep_id"),
                                               F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["round", "name"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: that of the largest ``doc_id``.

    Rows that repeat both ``doc_id`` and text are reduced to one; the values that its other
    columns keep come from one of them. A NULL text counts as empty.
    """
    kept = exact_groups(docs).filter("kept").select(
        F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_sha")).distinct()
    sha = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.withColumn("_text_sha", sha)
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_keep_id"])
                     & (rows["_text_sha"] == kept["_sha"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "_text_sha"]).select(docs.columns)


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
