"""Whitening of embeddings by a shifted Cholesky factorization.

The covariance of badly scaled vectors loses its small components when it is formed directly.
Here the centred vectors are made orthogonal instead: a pass over them sums their products, the
triangular factor of that sum is divided out of every row, and the next pass does the same with
what is left. The product of the factors, R, has the singular values and directions of the
centred vectors, so that its decomposition gives the components without squaring their scales.
Only sums of products, as large as a vector is long squared, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.session import staged

COMPONENTS = 4
#: Entries are whole multiples of 1 / SCALE, so that copies are equal and sums exact.
SCALE = 256
#: Scaled entries are held within this size.
LIMIT = 1 << 40


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers, for the rows with a vector of finite entries only."""
    valid = F.expr("embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) "
                   "AND abs(c) < double('Infinity'))")
    rows = vectors.where(valid).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), c.cast("double") * SCALE)))
        .cast("bigint")).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column(batch.schema.get_field_index("x"))
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of some rows at a time: added up in tasks, then by Spark.

    ``whole`` numbers are summed exactly, into Python's integers.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch))
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                             names=["i", "j", "v"])

    cells = fit.mapInArrow(sums, f"i bigint, j bigint, v {'bigint' if whole else 'double'}")
    total = F.sum(F.col("v").cast("decimal(38,0)") if whole else F.col("v"))
    rows = cells.groupBy("i", "j").agg(total.alias("v")).collect()
    out = np.zeros((max(r["i"] for r in rows) + 1, max(r["j"] for r in rows) + 1), object if whole else float)
    for r in rows:
        out[r["i"], r["j"]] = int(r["v"]) if whole else r["v"]
    return out


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular R with R'R = ``products`` + ``shift``, raised until such an R exists."""
    least = len(products) * np.finfo(float).eps * max(np.trace(products), 1e-300)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def principal_components(fit: DataFrame, n: int, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit directions (in columns) of the ``n`` rows of ``fit`` around ``mean``.

    Three passes: the first factor is shifted, so that it exists for dependent columns too, and
    the other two remove what the shift and rounding left.
    """
    factors: list[np.ndarray] = []
    for _ in range(3):
        def products(x: np.ndarray) -> np.ndarray:
            rest = (x - mean).T
            for factor in factors:
                rest = np.linalg.solve(factor.T, rest)
            return rest @ rest.T

        found = _summed(fit, products)
        factors.append(_factor(found, 0 if factors else 11 * len(found) ** 2 * np.finfo(float).eps * np.trace(found)))
    whole = factors[2] @ factors[1] @ factors[0]
    _, sizes, directions = np.linalg.svd(whole)
    return sizes ** 2 / n, directions.T


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every row of ``vectors`` (``vec_id``, ``embedding``).

    Entries count as whole multiples of 1/256, rounded down. Components come from each distinct
    vector once, so that copies carry no weight. Returns a row per vector and ``component``, from
    1 by falling variance: ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    scaled by ``n`` squared and exact; NULL if no long holds it), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of the
    whitened distinct vectors is from the identity).

    Rows whose vector is NULL or has a NULL or non-finite entry are left out. Shorter vectors count
    as ending in zeros. Directions in which nothing varies are no components, so a table with one
    distinct vector gives no rows. Repeated ids are rows like any others; other columns are ignored.
    """
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = scaled_vectors(vectors.select(F.col("vec_id").cast("bigint"), "embedding"))
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return rows.sparkSession.createDataFrame([], schema)
    sums = _summed(fit, lambda x: x.sum(0, keepdims=True), whole=True)[0]
    mean = np.array([s / n for s in sums])
    variances, directions = principal_components(fit, n, mean)
    real = variances > len(mean) * np.finfo(float).eps * variances[0]
    k = min(components, int(real.sum()))
    to_white = directions[:, :k] / np.sqrt(variances[:k])

    def white_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ to_white
        return white.T @ white

    error = float(np.abs(_summed(fit, white_products) / n - np.eye(k)).max())
    explained = variances[:k] / variances.sum()
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            white = (x - mean) @ to_white
            # whole numbers wrap around, so that a result is right whenever a long can hold it
            deviation = ((x * np.int64(n) - wrapped) ** 2).sum(1)
            too_large = ((x - mean) ** 2).sum(1) * float(n) ** 2 >= 2.0 ** 63
            size = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(size), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, n)),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)), pa.array(white.ravel()),
                 pa.array(np.tile(explained, size)), pa.array(np.full(size * k, error))],
                names=[f.strip().split()[0] for f in schema.split(",")])

    return rows.mapInArrow(project, schema)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of the whole ``embeddings`` table."""
    return whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
