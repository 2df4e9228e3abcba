"""Clustering around centroids over vectors compressed to a few bits a component.

Each component's range is cut into cells, and a vector is first known by its cells
alone. For every cell, tables hold the least and the greatest squared distance
that a component in it can have to each centroid's; their sums bound a vector's
distance to every centroid. A vector whose nearest interval lies below all others
is placed by its cells; for the others, the vector itself is read and compared
exactly. Results are therefore those of comparing every vector with every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import sum_over_tasks
from starmart.llm.storage import stored
from starmart.llm.vectors import matrix, whole_vectors
from starmart.sources.tables import read_table

#: With 8 bits, a cell is narrow enough to place most vectors of unit length, at a quarter of their size.
BITS = 8
#: Cells of equal width cover this many standard deviations on both sides of the mean; the outer two are open.
SPREAD = 4.0
#: Vectors compared at once.
ROWS = 2048


class Cells:
    """Cell borders of every component, and the distance tables of given centroids."""

    def __init__(self, count: int, sums: np.ndarray, squares: np.ndarray, bits: int):
        mean = sums / max(count, 1)
        spread = np.sqrt(np.maximum(squares / max(count, 1) - mean * mean, 0))
        steps = np.linspace(-SPREAD, SPREAD, (1 << bits) - 1)
        # A component x lies in cell i if border i - 1 <= x < border i.
        self.borders = np.ceil(mean[:, None] + spread[:, None] * steps)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component, a byte each."""
        found = [np.searchsorted(self.borders[d], vectors[:, d], "right") for d in range(vectors.shape[1])]
        return np.stack(found, axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by component, cell and centroid."""
        open_end = np.full((len(self.borders), 1), np.inf)
        low = np.concatenate([-open_end, self.borders], axis=1)[:, :, None]
        high = np.concatenate([self.borders - 1, open_end], axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        near = np.maximum(np.maximum(low - at, at - high), 0)
        far = np.maximum(np.abs(low - at), np.abs(high - at))
        empty = np.broadcast_to(low > high, near.shape)  # two borders in one place
        return np.where(empty, 0, near) ** 2, np.where(empty, 0, far) ** 2


def nearest(
    cells: np.ndarray, parts: pa.Array, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray
) -> np.ndarray:
    """The number of every vector's nearest centroid, the smaller one of equally near ones."""
    near, far = (np.zeros((len(cells), len(centroids))) for _ in range(2))
    for d in range(cells.shape[1]):
        near += tables[0][d][cells[:, d]]
        far += tables[1][d][cells[:, d]]
    possible = near <= far.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(open_rows):
        vectors = matrix(parts.take(pa.array(open_rows)), centroids.shape[1])
        # The vector's own squared length is the same for all centroids.
        distances = (centroids * centroids).sum(axis=1) - 2 * (vectors @ centroids.T)
        found[open_rows] = distances.argmin(axis=1)
    return found


def cluster_vectors(
    vectors: DataFrame, count: int, rounds: int = 5, size: int = 64, seed: int = 2, bits: int = BITS
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``) around ``count`` centroids.

    Vectors with exactly ``size`` components, none null or non-finite, take part, each
    component as ``floor(256 * x)``. The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256, fewer if there are fewer vectors. Each
    round places every vector and moves each centroid that has any to their mean, rounded
    down. Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia`` (sums of
    distances) and ``centroid_sha256``. Repeated rows count each; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors.select("vec_id", "embedding"), size))
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order, "parts").select("parts").limit(count).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.stack([np.frombuffer(r.parts, "<i4") for r in first]).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, size))
        for batch in batches:
            part = matrix(batch.column("parts"), size)
            total += [np.full(size, len(part)), part.sum(axis=0), (part * part).sum(axis=0)]
        return total

    seen, sums, squares = sum_over_tasks(whole.select("parts"), spread, np.zeros((3, size)))
    cells = Cells(int(seen[0]), sums, squares, bits)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.of(matrix(batch.column("parts"), size))
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(codes), [None, pa.py_buffer(codes.tobytes())])
            yield batch.append_column("cells", packed.cast(pa.binary()))

    known = stored(whole.mapInArrow(compressed, "vec_id long, parts binary, length2 double, cells binary"))

    def placed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        tables, exact = cells.tables(centroids), centroids.astype(np.float64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(-1, size)
                yield part, nearest(codes, part.column("parts"), tables, exact)

    for _ in range(rounds):

        def moved(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> np.ndarray:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for part, found in placed(batches, centroids):
                member = (found == np.arange(len(centroids))[:, None]).astype(np.float64)
                total[:, :size] += (member @ matrix(part.column("parts"), size)).astype(np.int64)
                total[:, size] += np.bincount(found, minlength=len(centroids))
            return total

        total = sum_over_tasks(known.select("parts", "cells"), moved, np.zeros((len(centroids), size + 1), np.int64))
        filled = total[:, size] > 0
        centroids = np.where(filled[:, None], total[:, :size] // np.maximum(total[:, size:], 1), centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in placed(batches, centroids):
            away = matrix(part.column("parts"), size) - centroids[found]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(found, pa.int32()), pa.array((away * away).sum(axis=1).astype(np.int64))],
                ["vec_id", "cluster", "distance"],
            )

    result = stored(known.mapInArrow(measured, "vec_id long, cluster int, distance long"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.inertia for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(clusters), "cluster").select(*RESULT_COLUMNS)


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
RESULT_COLUMNS = [column.split()[0] for column in RESULT.split(", ")]


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), count=40)
