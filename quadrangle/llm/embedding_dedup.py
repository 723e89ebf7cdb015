"""Near-duplicate embeddings by sorted projection passes.

Equal vectors count as one point. In each pass, points are ordered by their random hashes, read
one after the other: each hash is the interval that the projection on a random direction falls
into. Near points share most hashes, so in some pass they lie close together, and each point is
compared with its neighbours there. A label gets as many passes as its own density asks for,
measured in a trial order. Groups that the passes join are then compared in full, so that links
are counted exactly and rest on the whole vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.components import connected_components
from quadrangle.session import staged

SIMILARITY = 0.93
#: Each point is compared with at least this many points before it in a pass.
WINDOW = 256
#: Hashes of a point in one pass, and the width of their intervals for vectors of length 1.
HASHES, WIDTH = 32, 2.0
#: The chance that two points just similar enough are neighbours in no pass.
MISS = 1e-3
#: Passes beyond those, as neighbours in different partitions are not compared.
SPARE = 3
#: Passes compare vectors rounded to bytes, which moves a cosine by less than this.
ROUNDING = 0.01
SEED = 20240229
BLOCK_ROWS = 4096
#: Rows of a block that are compared at once.
SLICE_ROWS = 512


def _matrix(column: pa.Array | pa.ChunkedArray, kind: str = "<f4") -> np.ndarray:
    """Rows of numbers of one ``kind`` as unit vectors in double precision, padded with zeros."""
    rows = [np.frombuffer(v.as_py(), kind) for v in column]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for to, row in zip(out, rows):
        to[:len(row)] = row
    # scaled first, so that very large or small components keep a finite length
    out /= np.abs(out).max(1, initial=1e-300, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def comparable_vectors(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``space`` and ``vector``: ``space`` is NULL for rows that link with nothing.

    Vectors are compared within a space: those of one label and one length.
    """
    valid = F.expr("label IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 0 "
                   "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
                   "AND exists(embedding, x -> x <> 0)")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if v is None else np.array(v, "<f4").tobytes() for v in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(data, pa.binary())],
                                             names=["row", "vec_id", "space", "vector"])

    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"),
        F.when(valid, F.xxhash64("label", F.size("embedding"))).alias("space"),
        F.when(valid, F.col("embedding").cast("array<float>")).alias("embedding"))
    return staged(rows.mapInArrow(packed, "row bigint, vec_id bigint, space bigint, vector binary"), "vectors")


def shared_hash_chance(similarity: float) -> float:
    """The chance that two unit vectors of this cosine share one hash."""
    steps = WIDTH / math.sqrt(2 * (1 - similarity))
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def _hashed(points: DataFrame) -> DataFrame:
    """One row per point and pass (``n_passes`` of them): its hashes as bytes, its vector rounded to bytes."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, passes = _matrix(batch.column(2)), batch.column(3).to_numpy()
            top = np.abs(unit).max(1, initial=1e-300, keepdims=True)
            small = pa.array([v.tobytes() for v in np.rint(unit / top * 127).astype("i1")], pa.binary())
            for k in range(passes.max(initial=0)):
                at = np.flatnonzero(passes > k)
                rng = np.random.default_rng([SEED, k])
                shift = rng.uniform(0, WIDTH, HASHES)
                # drawn row by row, so that padding to a longer batch leaves the directions as they are
                along = unit[at] @ rng.standard_normal((unit.shape[1], HASHES))
                code = np.clip(np.floor((along + shift) / WIDTH) + 128, 0, 255).astype("u1")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), k, np.int32)), batch.column(1).take(pa.array(at)),
                     pa.array([c.tobytes() for c in code], pa.binary()), batch.column(0).take(pa.array(at)),
                     small.take(pa.array(at))], names=["pass", "space", "code", "row", "small"])

    return (points.select("row", "space", "vector", "n_passes")
            .mapInArrow(hashed, "pass int, space bigint, code binary, row bigint, small binary"))


def _in_order(hashed: DataFrame) -> DataFrame:
    keys = ["pass", "space", "code", "row"]
    return hashed.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _with_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    """Each batch behind the last ``WINDOW`` rows before it, and how many those are."""
    held = None
    for batch in batches:
        table, n_held = pa.Table.from_batches([batch]), 0
        if held is not None:
            table, n_held = pa.concat_tables([held, table]), held.num_rows
        yield table, n_held
        held = table.slice(max(0, table.num_rows - WINDOW))


def passes_per_space(points: DataFrame, similarity: float) -> DataFrame:
    """``space`` and ``n_passes`` for every space with more than ``WINDOW`` points.

    In a trial order, the hashes that a point shares with the one ``WINDOW`` places before it tell
    how many hashes two points must share to be neighbours for certain.
    """
    def depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, n_held in _with_tail(batches):
            code = np.frombuffer(b"".join(table.column("code").to_pylist()), "u1").reshape(-1, HASHES)
            space = table.column("space").to_numpy()
            at = np.arange(max(n_held, WINDOW), len(space))
            at = at[space[at] == space[at - WINDOW]]
            unlike = np.column_stack([code[at] != code[at - WINDOW], np.ones(len(at), bool)])
            yield pa.RecordBatch.from_arrays([pa.array(space[at]), pa.array(unlike.argmax(1))], names=["space", "depth"])

    trial = _hashed(points.withColumn("n_passes", F.lit(1))).drop("small")
    together = F.pow(F.lit(shared_hash_chance(similarity)), F.avg("depth") + 1)
    return (_in_order(trial).mapInArrow(depths, "space bigint, depth bigint").groupBy("space")
            .agg((F.ceil(math.log(MISS) / F.log1p(-together)) + SPARE).cast("int").alias("n_passes")))


def _firsts(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that chains of links lead to."""
    first = np.arange(len(linked))
    while True:
        now = np.minimum(first, np.where(linked, first, len(first)).min(1))
        if (now == first).all():
            return first
        first = now


def neighbour_links(points: DataFrame, similarity: float) -> DataFrame:
    """``row`` and ``first``: points joined with others among their neighbours in some pass.

    Rows that links connect within a stretch of the order share their ``first``, so a dense group
    gives one row per point, not all its pairs.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, n_held in _with_tail(batches):
            unit = _matrix(table.column("small"), "i1").astype("f4")
            row, space, turn = (table.column(c).to_numpy() for c in ("row", "space", "pass"))
            for start in range(n_held, len(row), WINDOW):
                near = slice(max(0, start - WINDOW), start + WINDOW)
                linked = ((unit[near] @ unit[near].T >= similarity - ROUNDING)
                          & (space[near, None] == space[near]) & (turn[near, None] == turn[near]))
                np.fill_diagonal(linked, False)
                at = np.flatnonzero(linked.any(1))
                if len(at):
                    found = row[near][at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(found[_firsts(linked[np.ix_(at, at)])])], names=["row", "first"])

    return _in_order(_hashed(points)).mapInArrow(compared, "row bigint, first bigint").where("row <> first")


def block_links(points: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """``row``, ``n`` and ``first`` for every point that links with others of its ``component``.

    A component is cut into blocks, and every pair of blocks is a task's worth. ``n`` is how many
    vectors the point links with there (``copies`` of each point), and ``first`` a row that these
    links lead to, the same one for all rows that they connect.
    """
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        unit, row, own = _matrix(pa.array(group["vector"], pa.binary())), group["row"].to_numpy(), group["own"].to_numpy()
        i, j, copies = group["i"].iloc[0], group["j"].iloc[0], group["copies"].to_numpy()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        others, n, first = unit[right].T, np.zeros(len(row), np.int64), np.arange(len(row))
        for start in range(0, len(left), SLICE_ROWS):
            asks = left[start:start + SLICE_ROWS]
            linked = (unit[asks] @ others >= similarity) & (asks[:, None] != right)
            n[asks] += linked @ copies[right]
            if i != j:
                n[right] += copies[asks] @ linked
            for k in np.flatnonzero(linked.any(1)):
                joined = first[np.append(right[linked[k]], asks[k])]
                if (joined != joined[0]).any():
                    first[np.isin(first, joined)] = joined.min()
        found = n > 0
        return pd.DataFrame({"row": row[found], "n": n[found], "first": row[first[found]]})

    blocks = points.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blocks"))
    members = (points.join(blocks, "component")
               .withColumn("own", F.expr("CAST(pmod(xxhash64(row), n_blocks) AS INT)"))
               .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)"))))
    return (members.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           "own", "row", "vector", "copies")
            .groupBy("component", "i", "j").applyInPandas(compared, "row bigint, n bigint, first bigint"))


def embedding_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of near-duplicate rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Rows link when their labels are equal and their cosine, in double precision, is at least
    ``similarity``. A link between two groups is missed with a chance of about ``MISS`` if its
    cosine is only just enough, and less otherwise. Returns one row per row: ``vec_id``,
    ``n_links``, ``component_id`` (smallest ``vec_id`` that links lead to) and ``kept`` (it is that
    one). Rows with a NULL label, id or vector, with a NULL or non-finite component, or with only
    zeros link with nothing, and so do vectors of different lengths. Rows that repeat an id are
    rows like any others. Other columns are ignored.
    """
    rows = comparable_vectors(vectors)
    points = staged(rows.where("space IS NOT NULL").groupBy("space", "vector").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies")), "points")
    planned = points.join(passes_per_space(points, similarity), "space", "left").fillna(SPARE, "n_passes")
    near = connected_components(neighbour_links(planned, similarity)).withColumnRenamed("node", "row")
    links = staged(block_links(points.select("row", "vector", "copies").join(near, "row"), similarity, BLOCK_ROWS),
                   "links")
    groups = (connected_components(links.select("row", "first")).withColumnRenamed("node", "row")
              .join(links.groupBy("row").agg(F.sum("n").alias("n")), "row"))
    known = points.join(groups, "row", "left").where("n > 0 OR copies > 1").select(
        "space", "vector", "least_id", F.coalesce("component", "row").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = known.join(smallest, "component").select("space", "vector", "component_id", "n_links")
    return rows.join(found, ["space", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.expr("vec_id <=> coalesce(component_id, vec_id)").alias("kept"))


def run_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more, over the whole ``embeddings`` table."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
