"""Exact clustering against a plain k-means over Python integers."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np

from polytally.llm import clustering as C


def plainly(rows, k=40, rounds=5, size=64):
    """The same clustering, comparing every vector with every centroid."""
    good = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in good]
    name = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (name(r[0]), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(whole, own) if c == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    own = assign()
    fits = lambda n: n if n < 1 << 63 else None
    found = []
    for (i, _), (distance, c) in zip(whole, own):
        inertia = fits(sum(d for d, other in own if other == c))
        digest = hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
        found.append((i, c, fits(distance), inertia, fits(sum(d for d, _ in own)), digest))
    return found


def table(spark, folder, rows):
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int")
    frame.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def vectors(n, seed=1):
    random = np.random.default_rng(seed)
    centres = random.normal(0, 1, (12, 64))
    return (centres[random.integers(0, 12, n)] + random.normal(0, 0.05, (n, 64))).round(3).tolist()


def test_clusters_equal_a_plain_recount(spark, scratch):
    found = vectors(900)
    found[3:60] = [found[2]] * 57
    odd = [None, [], [1.0] * 63, [math.nan] * 64, [math.inf, *[0.0] * 63], [None, *[0.0] * 63]]
    rows = list(enumerate(found)) + [(5, found[7]), (None, found[8]), (7, found[7])] + [(2000 + i, v) for i, v in enumerate(odd)]
    got = C.embedding_clusters(spark, table(spark, scratch, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plainly(rows), key=repr)


def test_large_numbers_stay_exact(spark, scratch):
    rows = [(i, [x * 10.0 ** (i % 4 * 3) for x in v]) for i, v in enumerate(vectors(70))] + [(100, [1e12] * 64), (101, [1e12] * 64)]
    got = C.embedding_clusters(spark, table(spark, scratch, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plainly(rows), key=repr)


def test_few_or_no_vectors(spark, scratch):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [0.25] * 64)]
    got = C.embedding_clusters(spark, table(spark, f"{scratch}/few", rows)).collect()
    assert sorted(map(tuple, got)) == sorted(plainly(rows))
    assert C.embedding_clusters(spark, table(spark, f"{scratch}/none", [(1, None)])).count() == 0


def test_curve_visits_neighbours_one_after_another():
    for size, bits in ((2, 3), (3, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=size)))
        places = C.hilbert(points, bits)
        assert sorted(places) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    random = np.random.default_rng(4)
    centroids = random.integers(-500, 500, (40, 64)).astype(float)
    block = centroids[7] + random.integers(-9, 9, (50, 64))
    chosen = C.candidates(block.min(axis=0), block.max(axis=0), centroids)
    assert 7 in chosen and len(chosen) < 5
