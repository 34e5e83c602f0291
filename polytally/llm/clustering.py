"""Exact k-means over whole-number vectors, with zone maps on a Hilbert curve.

Vectors lie along a Hilbert curve through their main directions, cut into blocks
of neighbours. Each block knows its box: the least and greatest value in every
dimension. The distance from a centroid to a box bounds its distance to all the
block's vectors, so a centroid that is farther from the box than another's
farthest corner is never compared. The others are compared exactly.

Blocks are stored once and read in every round. A round brings back one row of
sums per centroid, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.tables import stored

AXES = 6
BITS = 8
BLOCK = 256
SAMPLE = 4096
# Whole numbers up to this size have squared distances below 2**53 in 64 dimensions.
SMALL = float(1 << 22)
LONGEST = (1 << 63) - 1
BLOCKS = "ids array<long>, low binary, high binary, data binary"


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``points``, whole numbers of ``bits`` bits."""
    x = [column.astype(np.int64) for column in points.T]
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            turn = (x[i] & q) != 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(turn, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | ((column ^ flip) >> bit & 1)
    return key


class Curve:
    """Places of vectors on a curve through the main directions of a sample."""

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(axis=0)
        _, _, directions = np.linalg.svd(sample - self.centre, full_matrices=False)
        self.axes = directions[:AXES].T
        reach = (sample - self.centre) @ self.axes
        self.low = reach.min(axis=0)
        self.step = np.maximum(np.ptp(reach, axis=0), 1e-9) / (1 << BITS)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        cells = ((vectors - self.centre) @ self.axes - self.low) / self.step
        return hilbert(np.clip(np.nan_to_num(cells), 0, (1 << BITS) - 1), BITS)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocks_along(vectors: DataFrame, curve: Curve) -> DataFrame:
    """``vectors`` in blocks of up to ``BLOCK`` neighbours on the curve."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = curve.places(matrix(batch["vector"])) if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array(at, pa.int64())], names=["vec_id", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                values = matrix(part["vector"])
                low, high = values.min(axis=0), values.max(axis=0)
                rows.append((part["vec_id"].to_pylist(), low.tobytes(), high.tobytes(), values.tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.list_(pa.int64()), *[pa.binary()] * 3]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["ids", "low", "high", "data"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, place long")
    # Copies of one vector share a place; their ids spread them over several tasks.
    spread = placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
    return spread.select("vec_id", "vector").mapInArrow(pack, BLOCKS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Positions of the centroids that may be nearest to a vector in the box."""
    with np.errstate(over="ignore"):
        below, above = low - centroids, centroids - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        most = (np.maximum(-below, -above) ** 2).sum(axis=1).clip(0)
        # Rounding may move either bound by a few of its last digits.
        return np.flatnonzero(least * (1 - 1e-12) <= most.min() * (1 + 1e-12))


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, exact: list[list[int]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and the squared distance.

    Numbers too large for exact arithmetic on doubles are compared as Python integers.
    """
    chosen = candidates(low, high, centroids)
    near = centroids[chosen]
    if max(-low.min(), high.max(), np.abs(near).max()) <= SMALL and near.shape[1] <= 64:
        squared = (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ near.T) + (near**2).sum(axis=1)
        best = squared.argmin(axis=1)
        return chosen[best], squared[np.arange(len(best)), best].astype(np.int64)
    found, distances = [], []
    for vector in vectors.tolist():
        whole = [int(v) for v in vector]
        distance, at = min((sum((a - b) ** 2 for a, b in zip(whole, exact[c])), c) for c in chosen.tolist())
        found.append(at)
        distances.append(distance)
    return np.array(found, np.int64), np.array(distances, object)


class Clusters:
    """Centroids of whole numbers and the blocks that they divide."""

    def __init__(self, blocks: DataFrame, starts: list[list[int]]):
        self.blocks = blocks
        self.centroids = starts

    def _each_block(self, columns: list[str]):
        """A function from batches to each block's columns, nearest centroids and distances."""
        exact = self.centroids
        centroids = np.array(exact, np.float64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for row in batch.to_pylist():
                    low, high = np.frombuffer(row["low"]), np.frombuffer(row["high"])
                    vectors = np.frombuffer(row["data"]).reshape(-1, len(low))
                    yield (*(row[c] for c in columns), vectors, *nearest(vectors, low, high, exact, centroids))

        return run

    def move(self) -> None:
        """Moves each centroid to the mean of its vectors, rounded down; one without vectors stays."""
        k, each = len(self.centroids), self._each_block([])

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = [0] * k, np.zeros(k, np.int64)
            for vectors, clusters, _ in each(batches):
                for c in np.unique(clusters):
                    own = vectors[clusters == c]
                    small = np.abs(own).max(initial=0) <= SMALL
                    total = own.sum(axis=0).astype(np.int64).astype(object) if small else sum(np.array([int(v) for v in row], object) for row in own.tolist())
                    sums[c] = sums[c] + total
                    counts[c] += len(own)
            used = np.flatnonzero(counts).tolist()
            found = [[str(v) for v in sums[c]] for c in used]
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64()), pa.array(found, pa.list_(pa.string()))], names=["cluster", "n", "sums"])

        def total(table: pa.Table) -> pa.Table:
            rows = table["sums"].to_pylist()
            n = sum(table["n"].to_pylist())
            mean = [str(sum(map(int, column)) // n) for column in zip(*rows)]
            return pa.table({"cluster": table["cluster"][:1], "mean": pa.array([mean], pa.list_(pa.string()))})

        partials = self.blocks.mapInArrow(partial, "cluster int, n long, sums array<string>")
        means = partials.groupBy("cluster").applyInArrow(total, "cluster int, mean array<string>")
        moved = list(self.centroids)
        for cluster, mean in means.collect():
            moved[cluster] = [int(v) for v in mean]
        self.centroids = moved

    def assigned(self) -> DataFrame:
        """``vec_id``, ``cluster`` and ``distance`` of every vector. A squared
        distance of 2**63 or more is null."""
        each = self._each_block(["ids"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, _, clusters, distances in each(batches):
                whole = [d if d <= LONGEST else None for d in distances.tolist()]
                columns = [pa.array(ids, pa.int64()), pa.array(clusters, pa.int32()), pa.array(whole, pa.int64())]
                yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

        return self.blocks.mapInArrow(run, "vec_id long, cluster int, distance long")


def whole_vectors(rows: DataFrame, size: int, scale: float = 256.0) -> DataFrame:
    """``vec_id`` and ``vector``, ``scale`` times the ``embedding`` rounded down, of
    rows with ``size`` components that are all numbers; other rows are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(matrix(batch["embedding"]) * scale) if batch.num_rows else np.empty((0, size))
            # A number so large that its multiple is infinite counts as infinite.
            finite = np.isfinite(values).all(axis=1)
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(finite.sum() + 1) * size, pa.int32()), pa.array(values[finite].ravel()))
            yield pa.record_batch([batch["vec_id"].filter(pa.array(finite)), vectors], names=["vec_id", "vector"])

    x = F.col("embedding")
    full = rows.where(F.coalesce(F.size(x) == size, F.lit(False))).where(F.forall(x, lambda v: v.isNotNull()))
    typed = full.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding"))
    return typed.mapInArrow(run, "vec_id long, vector array<double>")


def clustered(vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` of all ``vectors`` (stored), and the centroids.

    The ``k`` vectors whose ids hash lowest with ``seed`` are the first centroids
    (fewer if there are fewer vectors), each of ``rounds`` rounds moves them.
    Repeated rows all count, as does a row without an id, which hashes as an empty
    one. Equal distances go to the smaller cluster number. A bounded sample of about
    ``SAMPLE`` vectors lays the curve; it affects speed only.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = [[int(v) for v in row.vector] for row in vectors.orderBy(order, "vector").limit(k).select("vector").collect()]
    if not starts:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), []
    one_in = max(1, vectors.count() // SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(one_in)) == 0).select("vector").limit(4 * SAMPLE).collect()
    curve = Curve(np.array([row.vector for row in sample] or starts, np.float64))
    found = Clusters(stored(blocks_along(vectors, curve), "vector-blocks"), starts)
    for _ in range(rounds):
        found.move()
    return stored(found.assigned(), "clustered-vectors"), found.centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the 64-component embeddings after five rounds, with the
    sums of squared distances (null where they pass 2**63) and a hash of each centroid."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 64), "whole-vectors")
    rows, centroids = clustered(vectors, k=40, rounds=5, seed=2)
    inertia: list[int | None] = [0] * len(centroids)
    distance = F.col("distance").cast("decimal(38,0)")
    for cluster, total, open_ones in rows.groupBy("cluster").agg(F.sum(distance), F.count_if(F.col("distance").isNull())).collect():
        inertia[cluster] = int(total) if not open_ones and total <= LONGEST else None
    overall = None if None in inertia or sum(inertia) > LONGEST else sum(inertia)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame(
        [(c, own, overall, digest) for c, (own, digest) in enumerate(zip(inertia, hashes))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    joined = rows.join(F.broadcast(facts), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
