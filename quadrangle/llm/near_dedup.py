"""Near-duplicate texts by HyperMinHash signatures, confirmed on full shingle sets.

A text's shingle hashes fall into buckets; each bucket's smallest hash is kept as its count
of leading zeros and a few bits of mantissa. Bands of these registers bring similar texts
together into families, without listing the pairs of a band. Inside a family, registers
estimate the similarity, corrected for chance agreement, and the full sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.components import connected_components
from quadrangle.session import discard, staged, work_dir

#: Shingles of five words and a similarity of 0.8, in percent, unless a job says otherwise.
WORDS, PERCENT = 5, 80
BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
#: 36 bands of 7 registers miss a pair at 0.8 with a chance of 0.0002, and join one at 0.3 with 0.008.
BANDS, BAND_REGISTERS = 36, 7
#: Within a family, 51 bands of 5 registers miss a pair at 0.8 with a chance of 2 in a billion.
FAMILY_BANDS, FAMILY_BAND_REGISTERS = 51, 5
#: Registers of unequal minima agree with about this chance: ln 2 / 4 cells of the mantissa.
COLLISION = 0.17 / (1 << MANTISSA_BITS)
#: Estimates may fall short by five standard deviations before a pair is left unconfirmed.
SLACK = 5 * (0.16 / BUCKETS) ** 0.5
BLOCK_SHINGLES = 2_000_000
CACHED_WORDS = 300_000


def _mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, words: int, known: _WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``words`` words.

    A-Z count as lower case; words are runs without ASCII white space. A text of fewer words is
    one shingle, and a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out + h[k:len(h) - size + 1 + k])
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The signature of a set of sorted hashes: leading zeros and mantissa of each bucket's minimum.

    A bucket without a hash takes the minimum of a hash function of its own over the whole set,
    so that small sets compare as well as large ones.
    """
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    at = np.searchsorted(hashes, edges)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    empty = np.flatnonzero((at == len(hashes)) | (least >> np.uint64(64 - BUCKET_BITS) != np.arange(BUCKETS)))
    least = least << np.uint64(BUCKET_BITS)
    for start in range(0, len(hashes) if len(empty) else 0, 4096):
        own = _mixed(hashes[start:start + 4096] ^ _mixed(edges[empty] + np.uint64(1))[:, None]).min(1)
        least[empty] = np.minimum(least[empty], own) if start else own
    # a float's exponent tells the leading zeros, and its first bits are the mantissa's
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return np.where(least == 0, 0, bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def band_keys(signs: np.ndarray, bands: int = BANDS, size: int = BAND_REGISTERS) -> np.ndarray:
    """One 64-bit key for each band of ``size`` registers, of one signature or of a matrix of them."""
    rows = signs[..., :bands * size].reshape(*signs.shape[:-1], bands, size)
    key = np.arange(bands, dtype=np.uint64)
    for k in range(size):
        key = _mixed(key * np.uint64(65537) + rows[..., k].astype(np.uint64) + np.uint64(1))
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (digest of the whole set) and ``bands`` of each row."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sizes, sets, bands = [], [], []
            for text in batch.column(1):
                h = shingle_hashes(text.as_py(), words, known)
                sizes.append(len(h))
                sets.append(hashlib.blake2b(h.tobytes(), digest_size=16).digest() if len(h) else None)
                bands.append(band_keys(registers(h)) if len(h) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        signed, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


class _BandMates:
    """The sets that share a band with a given one, less those already taken out."""

    def __init__(self, signs: np.ndarray):
        keys = band_keys(signs, FAMILY_BANDS, FAMILY_BAND_REGISTERS)
        _, band, size = np.unique(keys.ravel(), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(size[band] > 1)
        shared = shared[np.argsort(band[shared], kind="stable")]
        starts = np.diff(band[shared], prepend=-1) != 0
        self.bands = np.full(keys.shape, -1)
        self.bands.ravel()[shared] = np.cumsum(starts) - 1
        self.members = np.split(shared // FAMILY_BANDS, np.flatnonzero(starts)[1:])
        self.waiting = np.ones(len(signs), bool)

    def of(self, at: int) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for band in self.bands[at][self.bands[at] >= 0]:
            members = self.members[band]
            self.members[band] = members[self.waiting[members]]  # a set taken out is passed over once
            found.append(self.members[band])
        return np.unique(np.concatenate(found))


def link_members(sets: list[np.ndarray], signs: np.ndarray, percent: int,
                 seeds: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect ``sets`` exactly as all their similar pairs would.

    A set is compared only with those that share a band with it and are not yet reached from it, so
    a dense family takes few comparisons, and so does one of many unlike sets. With ``seeds`` (a
    mask), only pairs that hold a seed count.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    seeds = np.ones(len(sets), bool) if seeds is None else seeds
    mates = _BandMates(signs)
    for start in np.flatnonzero(seeds):
        reached = [start] if mates.waiting[start] else []
        mates.waiting[start] = False
        while reached:
            at = reached.pop()
            near = mates.of(at)
            near = near[(seeds[near] | seeds[at])
                        & (100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at]))]
            estimate = ((signs[near] == signs[at]).mean(1) - COLLISION) / (1 - COLLISION)
            hit = [int(k) for k in near[estimate >= percent / 100 - SLACK] if _similar(sets[k], sets[at], percent)]
            links += [(int(at), k) for k in hit]
            mates.waiting[hit] = False
            reached += hit
    return links


def _family_links(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (``a``, ``b``) within each group of ``members`` (``doc_id``, ``hashes``, ``seed``)."""
    def linked(group: pd.DataFrame) -> pd.DataFrame:
        sets, ids = [np.frombuffer(h, "<u8") for h in group["hashes"]], group["doc_id"].to_numpy()
        found = link_members(sets, np.stack([registers(s) for s in sets]), percent, group["seed"].to_numpy())
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return members.groupBy(*keys).applyInPandas(linked, "a bigint, b bigint")


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are similar.

    Rows link when 100 times the intersection of their sets is at least ``percent`` (80 or more)
    times the union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links lead to) and ``kept`` (it is that one) for each row. A NULL or blank text has no
    shingles and links with nothing, and neither does a row whose ``doc_id`` is NULL; both are
    kept. Rows that repeat a ``doc_id`` are one document with several texts. Other columns are
    ignored.
    """
    if percent < PERCENT:
        raise ValueError(f"bands are laid out for a similarity of {PERCENT} percent or more")
    rows = staged(signatures(docs, words), "signatures")
    sets = (rows.where("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id")
            .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"),
                 F.first("n_shingles").alias("n_shingles")))
    same = rows.where("doc_id IS NOT NULL").join(sets.select("set_id", "first"), "set_id").select("doc_id", "first")

    # Families: texts that share a band with others, each joined to the band's first text only.
    spark = docs.sparkSession
    path = work_dir(spark, "bands")
    sets.select("first", F.explode("bands").alias("band")).write.parquet(path)
    banded = spark.read.schema("first bigint, band bigint").parquet(path)
    shared = banded.groupBy("band").agg(F.min("first").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = staged(connected_components(
        banded.join(shared, "band").where("first <> hub").select("first", "hub").distinct())
        .select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")
    discard(spark, path)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([shingle_hashes(t.as_py(), words, known).tobytes()
                                                for t in batch.columns[-1]], pa.binary())],
                names=[*batch.schema.names[:-1], "hashes"])

    # A large family is cut into blocks of a bounded size; each is first compared with itself
    # and with block 0.
    sized = families.join(rows.groupBy("doc_id").agg(F.sum("n_shingles").alias("n")), "doc_id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("n_blocks"))
    placed = families.join(blocks, "family").withColumn(
        "block", F.expr("CAST(pmod(xxhash64(doc_id), n_blocks) AS INT)"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def members(chosen: DataFrame) -> DataFrame:
        """Rows of ``chosen`` (``doc_id`` and integer columns) with the hashes of their texts."""
        found = chosen.join(texts, "doc_id")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema)
        return found.select(*chosen.columns, "text").mapInArrow(hashed, f"{fields}, hashes binary")

    own = members(placed).withColumn("task", F.explode(F.expr(
        "IF(block = 0, sequence(0, n_blocks - 1), array(block))"))).withColumn("seed", F.lit(True))
    links = staged(_family_links(own, ["family", "task"], percent), "links")

    # Then the few rows of a cut family that are outside its largest group meet all its blocks.
    cut = placed.where("n_blocks > 1")
    if not cut.isEmpty():
        group = connected_components(links)
        cut = cut.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        main = (cut.groupBy("family", "component").count().groupBy("family")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        cut = staged(cut.join(main, "family").withColumn("seed", F.col("component") != F.col("main")), "cut-families")
        seeds = cut.groupBy("family").agg(
            F.ceil(F.max("n_blocks") * F.avg(F.col("seed").cast("int"))).cast("int").alias("n_seeds")).where("n_seeds > 0")
        cut = cut.join(seeds, "family").select("family", "doc_id", "seed", "block", "n_blocks", "n_seeds")
        meets = members(cut).withColumn("part", F.expr("CAST(pmod(xxhash64(doc_id, 1), n_seeds) AS INT)"))
        everyone = meets.withColumn("seed", F.lit(False)).withColumn(
            "part", F.explode(F.expr("sequence(0, n_seeds - 1)")))
        asking = meets.where("seed").withColumn("block", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        links = links.unionByName(_family_links(everyone.unionByName(asking), ["family", "block", "part"], percent))

    found = connected_components(links.toDF("doc_id", "first").unionByName(same)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest ``doc_id``.

    Rows that repeat both id and text are reduced to one. Different texts of one id are documents of
    their own, and stay before others of their group. Rows with a NULL ``doc_id`` all stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    text = F.xxhash64("doc_id", "text")
    several = staged(known.select("doc_id", text.alias("t")).distinct().groupBy("doc_id").count()
                     .where("count > 1").select(F.col("doc_id").alias("_repeated")), "repeated-ids")
    own_id = F.when(F.col("_repeated").isNull(), F.col("doc_id").cast("bigint")).otherwise(-1 - F.shiftrightunsigned(text, 1))
    named = known.join(several, F.col("doc_id") == F.col("_repeated"), "left").withColumn("_own_id", own_id)
    kept = near_groups(named.select(F.col("_own_id").alias("doc_id"), "text"), words, percent).where("kept").select(
        F.col("doc_id").alias("_own_id")).distinct()
    return (named.join(kept, "_own_id", "left_semi").dropDuplicates(["_own_id"]).select(docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups over the whole ``documents`` table: shingles of two words, similarity of 0.8 or more."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
