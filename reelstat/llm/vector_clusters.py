"""Centroid clustering of vectors over a vector approximation file.

Every vector is stored twice in one table: in full, and as a few bits per dimension that name the
cell it lies in. For each centroid, a small table of distances to every cell bounds the distance of a vector from its
cells alone. Where the bounds leave one centroid, the vector's cluster is known without its
components; only vectors whose bounds overlap, or whose cluster changes, are fetched in full.

Components are integers and all sums exact, so results depend neither on how rows are spread over
tasks nor on the cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import run_folder

#: Components beyond this are refused: squared distances would not fit 64 bits.
LARGEST = 1 << 27
#: Stands for the open end of an outermost cell.
_FAR = 1 << 28


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of an array."""
    column = column.cast(pa.binary())
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data.view(kind).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of an array as binary values."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.strides[0] if len(rows) else 0)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector has exactly ``dimensions`` components, none of
    them NULL or not finite. A vector is stored as 32-bit integers floor(scale * component)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False))
            flat = pc.list_flatten(fitting.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = flat.reshape(fitting.num_rows, dimensions)
            finite = np.isfinite(values).all(axis=1)  # NULL has become NaN
            scaled = np.floor(values[finite] * scale)
            if (np.abs(scaled) > LARGEST).any():
                raise ValueError(f"a component is beyond {LARGEST / scale:g}; squared distances would not fit 64 bits")
            yield pa.RecordBatch.from_arrays([fitting.column(0).filter(pa.array(finite)), _binary(scaled.astype("<i4"))], names=["vec_id", "vector"])

    return vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")).mapInArrow(encode, "vec_id bigint, vector binary")


@dataclass(frozen=True)
class Cells:
    """Cuts each dimension into 2**bits cells: equal ones over the range of some sample vectors
    and a margin, and open ones on both sides. ``edges[d]`` holds the first value of each cell but the first."""

    edges: np.ndarray
    bits: int

    @classmethod
    def over(cls, sample: np.ndarray, bits: int) -> Cells:
        low, high = sample.min(axis=0), sample.max(axis=0)
        margin = (high - low) // 4 + 1
        return cls(np.linspace(low - margin, high + margin, (1 << bits) - 1, dtype=np.int64, axis=1), bits)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of vectors, as packed bits."""
        cells = np.stack([np.searchsorted(edge, vectors[:, d], "right") for d, edge in enumerate(self.edges)], axis=1)
        return np.packbits((cells[:, :, None] >> np.arange(self.bits)[::-1] & 1).astype(np.uint8).reshape(len(vectors), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed, axis=1, count=len(self.edges) * self.bits).reshape(len(packed), -1, self.bits)
        return bits @ (1 << np.arange(self.bits)[::-1])

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared difference by dimension, cell and centroid."""
        below = np.full((len(self.edges), 1), -_FAR)
        first = np.concatenate([below, self.edges], axis=1)[:, :, None]
        last = np.concatenate([self.edges - 1, -below], axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        least = np.maximum(np.maximum(first - at, at - last), 0)
        return least**2, np.maximum(np.abs(first - at), np.abs(last - at)) ** 2


def _possible(cells: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which centroids may be the nearest of each vector, going by its cells."""
    least, greatest = (sum(table[d].take(cells[:, d], axis=0) for d in range(len(table))) for table in bounds)
    return least <= greatest.min(axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, possible: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest possible centroid of each vector, the smaller number in a tie, and its squared distance."""
    row, centroid = np.nonzero(possible)
    distance = np.full(possible.shape, np.iinfo(np.int64).max)
    for lo in range(0, len(row), 100_000):
        r, c = row[lo : lo + 100_000], centroid[lo : lo + 100_000]
        apart = vectors[r] - centroids[c]
        distance[r, c] = np.einsum("ij,ij->i", apart, apart)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(nearest)), nearest]


def _to_fetch(cells: Cells, now: np.ndarray, before: np.ndarray | None):
    """A column function from packed cells to the possible centroids, now and before, as packed bits;
    NULL if the cells show that the cluster stays the same."""
    tables = [cells.bounds(c) for c in (now, before) if c is not None]

    @F.arrow_udf("binary")
    def fetch(packed: pa.Array) -> pa.Array:
        found = []
        for lo in range(0, len(packed), 4096):
            codes = cells.unpack(_matrix(packed[lo : lo + 4096], np.uint8))
            possible = [_possible(codes, table) for table in tables]
            same = (possible[0] == possible[-1]).all(axis=1) & (possible[0].sum(axis=1) == 1) & (before is not None)
            both = _binary(np.packbits(np.concatenate(possible, axis=1), axis=1))
            found.append(pc.if_else(pa.array(same), pa.scalar(None, pa.binary()), both))
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return fetch


def _moves(stored: DataFrame, cells: Cells, now: np.ndarray, before: np.ndarray | None) -> np.ndarray:
    """How the number of vectors (first column) and their sum change in every cluster when the centroids
    move from ``before`` to ``now``. Without ``before``, all vectors are new."""
    k, dimensions = now.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                vectors = _matrix(part.column(0), "<i4").astype(np.int64)
                counted = np.concatenate([np.ones((len(vectors), 1), np.int64), vectors], axis=1)
                possible = np.unpackbits(_matrix(part.column(1), np.uint8), axis=1).astype(bool)
                np.add.at(change, _nearest(vectors, possible[:, :k], now)[0], counted)
                if before is not None:
                    np.subtract.at(change, _nearest(vectors, possible[:, k : 2 * k], before)[0], counted)
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(change[cluster, place])], names=["cluster", "place", "change"])

    fetched = stored.select("vector", _to_fetch(cells, now, before)("cells").alias("possible")).where("possible IS NOT NULL")
    sums = fetched.mapInArrow(add_up, "cluster bigint, place bigint, change bigint").groupBy("cluster", "place").agg(F.sum("change"))
    total = np.zeros((k, dimensions + 1), np.int64)
    for cluster, place, change in sums.collect():  # at most one row per centroid and component
        total[cluster, place] = change
    return total


def _assigned(stored: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """Every vector's cluster and squared distance, comparing only centroids that its cells allow."""
    bounds = cells.bounds(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                possible = _possible(cells.unpack(_matrix(part.column(1), np.uint8)), bounds)
                cluster, distance = _nearest(_matrix(part.column(2), "<i4").astype(np.int64), possible, centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return stored.select("vec_id", "cells", "vector").mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame,
    *,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: str = "2",
    bits: int = 8,
    sample: int = 400,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """k-means over all whole vectors: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors are those of :func:`whole_vectors`; other rows are left out. The centroids start as the vectors with the smallest SHA-256
    of ``<seed>:<id>``. In every round each vector goes to its nearest centroid (the smaller
    number in a tie), which then moves to the floor of their mean; one without vectors stays. The
    distance is squared, an inertia adds up distances. With fewer vectors than
    ``clusters``, each starts a cluster. An empty table gives no rows, repeated rows count each.

    The ``sample`` vectors with the smallest hashes only decide where cells begin.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector_clusters")
    whole = whole_vectors(vectors, dimensions, scale, id_col=id_col, vector_col=vector_col)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(place, "vector").limit(max(sample, clusters)).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    known = np.stack([np.frombuffer(row.vector, "<i4") for row in first]).astype(np.int64)
    cells, centroids = Cells.over(known, bits), known[:clusters]

    @F.arrow_udf("binary")
    def cells_of(column: pa.Array) -> pa.Array:
        return _binary(cells.of(_matrix(column, "<i4")))

    whole.withColumn("cells", cells_of("vector")).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema("vec_id bigint, vector binary, cells binary").parquet(f"{folder}/vectors")

    before, sums = None, np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        sums += _moves(stored, cells, centroids, before)
        before, counts = centroids, sums[:, :1]
        centroids = np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), centroids)

    _assigned(stored, cells, centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema("vec_id bigint, cluster int, distance bigint").parquet(f"{folder}/assigned")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
