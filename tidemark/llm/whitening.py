"""Whitening of embeddings: leading principal components scaled to unit variance.

Entries are put on a fixed grid, so counts and sums are exact whole numbers
whatever the order in which tasks finish. The covariance is summed up by the
tasks around the exact mean; its eigenvectors are found once and travel with
the projection. Only matrices of dimension x dimension reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.eigen import leading_pairs

# An entry c becomes the whole number floor(GRID * c) + OFFSET.
GRID, OFFSET = 64, 1_000_000
# Entries beyond this size are taken as this size, so that grid values fit a long.
LARGEST = 2.0**50
# Components with a smaller share of the leading eigenvalue are noise and can't be scaled to unit variance.
LEAST_SHARE = 1e-12


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the vectors that can be whitened together.

    Left out are NULL vectors, vectors with a NULL or non-finite entry, and
    vectors whose length isn't the most frequent one (of ties, the greatest).
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(c, F.lit(0.0))))
    rows = vectors.select(F.col(id_col).alias("vec_id"), entries.alias("vector")).where(finite & (F.size("vector") > 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def grid_values(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    whole = np.floor(np.clip(flat, -LARGEST, LARGEST) * GRID).astype(np.int64) + OFFSET
    return whole.reshape(len(vectors), -1)


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Halves are summed apart, so that no sum leaves the range of a long.
            x = grid_values(batch.column("vector"))
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))), pa.array(high), pa.array(low)],
                names=["dim", "n", "high", "low"])

    parts = rows.select("vector").mapInArrow(run, "dim long, n long, high long, low long")
    whole = F.col("high").cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(11,0)") + F.col("low")
    sums = parts.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
    found = sums.select("dim", "n", whole.alias("sum")).orderBy("dim").collect()
    return (int(found[0]["n"]), [int(r["sum"]) for r in found]) if found else (0, [])


def covariance(rows: DataFrame, n: int, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Covariance, with divisor ``n``, of ``values(vectors)``, whose mean must be close to zero.

    Each task adds up its rows; what is left of the mean is taken off at the end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            z = values(batch.column("vector"))
            z = np.hstack((z, np.ones((len(z), 1))))
            total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            i, j = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    sums = rows.select("vector").mapInArrow(run, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product"))
    found = sums.toPandas().to_numpy()
    if not len(found):
        return np.empty((0, 0))
    i, j = found[:, 0].astype(int), found[:, 1].astype(int)
    full = np.zeros((i.max() + 1, i.max() + 1))
    full[i, j] = full[j, i] = found[:, 2] / n
    mean = full[-1, :-1]
    return full[:-1, :-1] - np.outer(mean, mean)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Every usable vector on the leading components, each scaled to unit variance: one row per vector and component.

    ``n`` is the number of vectors, ``deviation`` the exact squared distance
    from the mean times n squared (NULL where it exceeds a long), ``explained``
    the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity. Components
    without variance are left out, so equal vectors, like an empty table, give
    no rows. Repeated rows count as often as they occur; a NULL id is kept. See
    ``usable`` for the vectors left out.
    """
    rows = usable(vectors, id_col, vector_col)
    n, sums = _sums(rows)
    whole, rest = np.array([divmod(s, n) for s in sums], dtype=np.int64).reshape(-1, 2).T
    share = rest / max(n, 1)

    def centred(vectors: pa.Array) -> np.ndarray:
        return (grid_values(vectors) - whole) - share

    spread = covariance(rows, n, centred)
    values, axes = leading_pairs(spread, components)
    kept = int((values > LEAST_SHARE * max(values.max(initial=0.0), 1e-300)).sum())
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / (np.trace(spread) or 1.0)
    white = covariance(rows, n, lambda vectors: centred(vectors) @ scaled) if kept else np.empty((0, 0))
    error = float(np.abs(white - np.eye(len(white))).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(batch)
            apart = grid_values(batch.column("vector")) - whole
            if n * float(np.abs(apart).max(initial=0) + 1) < 2.0**31 / np.sqrt(len(whole)):
                deviation = ((n * apart - rest) ** 2).sum(axis=1).tolist()
            else:
                exact = ((n * apart.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
                deviation = [d if d < 1 << 63 else None for d in exact]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), kept))),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)), pa.array(np.full(size * kept, n, np.int64)),
                 pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(size), kept))),
                 pa.array(((apart - share) @ scaled).ravel()), pa.array(np.tile(explained, size)),
                 pa.array(np.full(size * kept, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
                                "whitened double, explained double, identity_error double")
