"""Exact top-k search by inner product, with MaxScore pruning.

A query's terms are its vector's dimensions, and a dimension's postings are the
candidates' values in it. What a term can add to a score lies between two bounds.
Once ``k`` scores are known, the terms split in two: the non-essential ones
together cannot lift any candidate from the least to the ``k``-th best score.
Essential terms are summed for every candidate, the others only for candidates
that could still reach that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.llm.tables import stored

QUERIES_AT_ONCE = 16_384
CANDIDATES_AT_ONCE = 8_192
PROBED = 8
EXACT = float(1 << 53)
LARGEST = (1 << 63) - 1


def essential_terms(reach: np.ndarray, needed: float) -> int:
    """How many of the terms, in descending order of ``reach``, are essential: the
    rest together stay below ``needed``. All are if nothing is needed yet."""
    together = np.append(np.cumsum(reach[::-1])[::-1], 0.0)
    return int(np.argmax(together < needed)) if needed > 0 else len(reach)


def best_of_shard(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, floor: float) -> np.ndarray:
    """Positions of all candidates that may be among the ``k`` best and reach ``floor``.

    ``postings`` has a row per dimension, ``low`` and ``high`` its extremes.
    """
    ends = np.stack([query * low, query * high])
    least, most = ends.min(axis=0), ends.max(axis=0)
    order = np.argsort(least - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
    partial = query[order[:PROBED]] @ postings[order[:PROBED]]
    # The k candidates that lead on the widest terms give a first threshold.
    if len(partial) > k:
        lead = np.argpartition(-partial, k - 1)[:k]
        floor = max(floor, float((query @ postings[:, lead]).min()))
    split = max(PROBED, essential_terms((most - least)[order], floor - least.sum()))
    partial += query[order[PROBED:split]] @ postings[order[PROBED:split]]
    alive = np.flatnonzero(partial + rest[min(split, len(order))] >= floor)
    scores = partial[alive]
    # Non-essential terms are probed while a candidate is competitive.
    for at in range(split, len(order), PROBED):
        terms = order[at : at + PROBED]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        stay = scores + rest[min(at + PROBED, len(order))] >= floor
        alive, scores = alive[stay], scores[stay]
    return alive


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ids tell rows apart, and a query never finds its own id. Ties go to
    the smaller id. Vectors of another length than the query's score nothing. A
    score among a query's best that does not fit into 64 bits ends the job with an
    error that names both vectors.

    Queries take turns in blocks of about ``QUERIES_AT_ONCE``. A block is sent to all
    tasks, each of which searches its shard of the candidates; the merged lists are
    stored before the next block is sent, so the driver holds one block at a time.
    """
    spark = queries.sparkSession
    n_blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    numbered = stored(queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")), "queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(n_blocks):
        rows = numbered.where(F.col("block") == block).select("vec_id", "vector").collect()
        sent = spark.sparkContext.broadcast([(r[0], np.array(r[1])) for r in rows])
        best = candidates.select("vec_id", "vector").mapInArrow(_searcher(sent, k), "query_id long, vec_id long, score long")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.unionByName(stored(ranked, "nearest-vectors"))
        sent.unpersist()
    return found


def _searcher(sent, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {query_id: [] for query_id, _ in sent.value}
        for batch in (b.slice(at, CANDIDATES_AT_ONCE) for b in batches for at in range(0, b.num_rows, CANDIDATES_AT_ONCE)):
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                ids = rows["vec_id"].to_numpy()
                postings = np.ascontiguousarray(rows["vector"].flatten().to_numpy().reshape(len(ids), size).T)
                low, high = postings.min(axis=1), postings.max(axis=1)
                most = np.maximum(np.abs(low), np.abs(high))
                for query_id, query in sent.value:
                    if len(query) != size:
                        continue
                    so_far = best[query_id]
                    if np.abs(query) @ most < EXACT:
                        floor = -so_far[k - 1][0] if len(so_far) == k else -np.inf
                        # One more than k: the query's own vector may be among them.
                        at = best_of_shard(query, postings, low, high, k + 1, -np.inf if floor == -np.inf else floor)
                        scores = (query @ postings[:, at]).astype(np.int64).tolist()
                    else:
                        at = np.arange(len(ids))
                        whole = [int(q) for q in query]
                        scores = [sum(a * int(b) for a, b in zip(whole, v)) for v in postings.T.tolist()]
                    new = [(-s, i) for s, i in zip(scores, ids[at].tolist()) if i != query_id]
                    if new:
                        best[query_id] = sorted(so_far + new)[:k]
        rows = [(q, i, -s) for q, found in best.items() for s, i in found]
        for query_id, vec_id, score in rows:
            if abs(score) > LARGEST:
                raise OverflowError(f"the inner product of vectors {query_id} and {vec_id} does not fit into 64 bits")
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every row whose id is divisible by 50.

    Components count as whole 256ths, rounded down. Vectors that are null or
    hold a null, infinite or undefined component, and rows without an id, take
    no part.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where("vec_id IS NOT NULL").where(finite)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("double"))
    vectors = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")), "vectors")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
