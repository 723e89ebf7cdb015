"""Shards of a bounded size by extendible hashing, in DataFrame operations only.

A directory of hash prefixes starts with as many bits as an even spread needs. Only the
buckets that hold more bytes than the limit are split on one more bit, until all fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrangle.session import discard, staged, work_dir

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 64


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of ``address`` as a number; Java shifts by 64 as if by 0."""
    return F.shiftrightunsigned("address", ADDRESS_BITS - bits) if bits else F.lit(0).cast("bigint")


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _addressed(docs: DataFrame, carried: list[str], shard_bytes: int) -> DataFrame:
    """``doc`` (the ``carried`` columns), ``doc_bytes`` and ``address`` of each row.

    To be written once: the row number that tells repeats apart must not change between reads.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    return (docs.select(F.struct(*[docs[f"`{c}`"] for c in carried]).alias("doc"), _text_bytes().alias("doc_bytes"),
                        F.xxhash64("doc_id").alias("id_hash"), F.monotonically_increasing_id().alias("row"))
            .select("doc", "doc_bytes", F.expr(
                "(id_hash & ~16777215L) | (xxhash64(row) & 16777215L)").alias("address")))


def _place(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """``doc``, ``address``, ``shard``, ``doc_bytes``, ``shard_bytes`` and ``shard_rows`` of rows with an address."""
    small, large = rows.filter(F.col("doc_bytes") <= shard_bytes), rows.filter(F.col("doc_bytes") > shard_bytes)

    total = small.agg(F.sum("doc_bytes")).first()[0] or 0
    bits = max(0, math.floor(math.log2(max(1, total / shard_bytes))))
    crowded, leaves, depths = None, None, []
    while True:
        # rows of buckets that fit have left; the first round looks at all
        left = small if crowded is None else small.join(
            crowded.select(F.col("prefix").alias("_p")), _prefix(bits - 1) == F.col("_p"), "left_semi")
        buckets = staged(left.groupBy(_prefix(bits).alias("prefix"))
                         .agg(F.sum("doc_bytes").alias("shard_bytes"),
                              F.count(F.lit(1)).alias("shard_rows"))
                         .withColumn("bits", F.lit(bits)), "shard-buckets")
        full = (F.col("shard_bytes") > shard_bytes) & F.lit(bits < ADDRESS_BITS)
        crowded, fits = buckets.filter(full), buckets.filter(~full)
        leaves = fits if leaves is None else leaves.unionByName(fits)
        depths.append(bits)
        if crowded.isEmpty():
            break
        bits += 1

    # A row lies in exactly one bucket of the directory, at one of the depths in use.
    slots = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), _prefix(b).alias("prefix"))
                                for b in depths]))
    placed = (small.withColumn("slot", slots).select("doc", "address", "doc_bytes", "slot.*")
              .join(leaves, ["bits", "prefix"])
              .select("doc", "address", F.expr("right(lpad(bin(prefix), 64, '0'), bits)").alias("shard"),
                      "doc_bytes", "shard_bytes", "shard_rows"))
    alone = large.select("doc", "address", F.expr("concat('+', lpad(bin(address), 64, '0'))").alias("shard"),
                         "doc_bytes", F.col("doc_bytes").alias("shard_bytes"),
                         F.lit(1).cast("bigint").alias("shard_rows"))
    return placed.unionByName(alone)


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: its shard, so that no shard's texts exceed ``shard_bytes``.

    Returns ``doc_id``, ``shard`` (the bucket's hash bits as text), ``doc_bytes`` (of the text
    in UTF-8; a NULL text has 0), ``shard_bytes`` and ``shard_rows``. A text that alone is over
    the limit gets a shard of its own, named by ``+`` and all its bits. The address is a hash of
    ``doc_id``; its last 24 bits tell apart rows that repeat an id, so repeats spread as well.
    Other columns are ignored.
    """
    rows = staged(_addressed(docs, ["doc_id"], shard_bytes), "shard-rows")
    return _place(rows, shard_bytes).select("doc.doc_id", "shard", "doc_bytes", "shard_bytes", "shard_rows")


def write_shards(docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES) -> str:
    """Write every row of ``docs`` as Parquet with one folder per shard, and return the path.

    Without ``path`` a new folder under the session's shared folder is used. Rows that repeat an
    id are rows like any others. A column named ``shard`` is replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("shard")
    path = path or work_dir(spark, "shards")
    rows, held = _addressed(docs, docs.columns, shard_bytes), work_dir(spark, "shard-rows")
    rows.write.option("compression", "zstd").parquet(held)
    # by range, so that tasks are even however few or many shards there are
    (_place(spark.read.schema(rows.schema).parquet(held), shard_bytes)
     .repartitionByRange("shard", "address").select("doc.*", "shard")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    discard(spark, held)
    return path


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote from a table of ``schema``, with their ``shard``."""
    fields = StructType([f for f in schema if f.name.lower() != "shard"]).add("shard", "string")
    # the only shard of a small table has no bits, which a folder name gives back as NULL
    return spark.read.schema(fields).parquet(path).withColumn("shard", F.coalesce("shard", F.lit("")))


def run_hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` in shards of at most 64 MB of text, and list each row as its shard has it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = read_shards(spark, write_shards(docs), docs.schema).select("doc_id", "shard", _text_bytes().alias("doc_bytes"))
    shards = rows.groupBy("shard").agg(F.sum("doc_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"))
    return rows.join(shards, "shard").select("doc_id", "shard", "doc_bytes", "shard_bytes", "shard_rows")
