"""Exchanging many small numbers per document as a few packed arrays.

A corpus has thousands of word windows for every document. As rows they would
cost several times their size in a shuffle; here a batch of documents sends one
row per bucket, with the hashes that fall into it as one binary column and the
documents they come from as run lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytally.llm.tables import shuffle_partitions

BYTES_PER_BUCKET = 24_000_000


def bucket_count(documents: DataFrame) -> int:
    """Enough buckets that each holds the windows of about 24 MB of text."""
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(shuffle_partitions(documents.sparkSession), size // BYTES_PER_BUCKET + 1)


def bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket, 0 to n-1, that the upper 32 bits of each hash fall into."""
    found = (hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    return found.astype(np.uint16 if n <= 1 << 16 else np.uint32)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs with the positions of its entries, in order."""
    order = np.argsort(buckets, kind="stable")
    dealt = buckets[order]
    edges = run_starts(dealt)
    for low, high in zip(edges, [*edges[1:], len(order)]):
        yield int(dealt[low]), order[low:high]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal values begins."""
    if len(values) == 0:
        return np.empty(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])


def run_lengths(starts: np.ndarray, n: int) -> np.ndarray:
    return np.diff(starts, append=n)


def joined(column, kind: str) -> np.ndarray:
    """All arrays of a binary column as one."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
