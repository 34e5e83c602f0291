"""Removing passages that an earlier document already holds.

Every window of ``width`` words gets a Rabin-Karp hash. The hashes are dealt to
buckets by value; in its bucket each hash finds the smallest document that holds
it, and every later document learns which of its windows repeat. Overlapping
repeated windows merge into maximal spans, whose words are removed.

Trillions of windows hold some that share a 64-bit hash by chance, so each carries
another 32 bits, its check, and windows are equal only if both are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polytally.llm.blocks import bucket_count, bucket_of, by_bucket, joined, run_lengths, run_starts
from polytally.llm.tables import read_documents, stored, tidied
from polytally.llm.words import OTHER_MULTIPLIER, covered, slices, window_hashes, word_hashes

SENT = (
    "bucket int, docs binary, lengths binary, hashes binary, checks binary, "
    "known_docs binary, known_lengths binary, known_hashes binary, known_checks binary"
)
ANSWERED = "part int, docs binary, lengths binary, hashes binary, checks binary"
DOCS_AT_ONCE = 2500


def window_keys(text: bytes | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the check of every window, in order."""
    words = word_hashes(text)
    checks = window_hashes(words, width, OTHER_MULTIPLIER) >> np.uint64(32)
    return window_hashes(words, width), checks.astype("<u4")


def _later(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat a window of a smaller document, and the position of one
    entry per window from its smallest document. ``docs`` ascends."""
    order = np.argsort(hashes, kind="stable")
    new = (np.diff(hashes[order]) != 0, np.diff(checks[order]) != 0)
    if (~new[0] & new[1]).any():
        # Different windows with one hash: bring equal ones together.
        order = np.lexsort((checks, hashes))
        new = (np.diff(hashes[order]) != 0, np.diff(checks[order]) != 0)
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), new[0] | new[1]]))
    smallest = docs[order[starts]]
    later = np.zeros(len(hashes), bool)
    later[order] = docs[order] > np.repeat(smallest, run_lengths(starts, len(order)))
    return later, np.sort(order[starts])


def _packed(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    starts = run_starts(docs)
    return docs[starts].tobytes(), run_lengths(starts, len(docs)).astype(np.uint32).tobytes(), hashes.tobytes(), checks.tobytes()


def repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``windows`` and ``checks``: keys of its windows that a smaller ``doc_id`` also holds."""
    n_buckets = bucket_count(documents)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            ids = batch["doc_id"].to_numpy()
            texts = batch["text"].cast(pa.binary())
            order = np.argsort(ids, kind="stable")
            windows = [window_keys(texts[i].as_py(), width) for i in order.tolist()]
            docs = np.repeat(ids[order], [len(hashes) for hashes, _ in windows])
            hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in windows)])
            checks = np.concatenate([np.empty(0, "<u4"), *(c for _, c in windows)])
            # Of each hash only the batch's smallest document still has to ask.
            # The others know their answer and travel by document, which
            # spreads a passage that very many documents share.
            later, asking = _later(hashes, checks, docs)
            rows = {b: _packed(hashes[asking[at]], checks[asking[at]], docs[asking[at]]) for b, at in by_bucket(bucket_of(hashes[asking], n_buckets))}
            known_hashes, known_checks, known_docs = hashes[later], checks[later], docs[later]
            known = {
                b: _packed(known_hashes[at], known_checks[at], known_docs[at])
                for b, at in by_bucket((known_docs % n_buckets).astype(np.uint32))
            }
            none = (b"", b"", b"", b"")
            table = [(b, *rows.get(b, none), *known.get(b, none)) for b in sorted(rows.keys() | known.keys())]
            kinds = [pa.int32(), *[pa.binary()] * 8]
            columns = zip(*table) if table else [[]] * 9
            names = [field.split()[0] for field in SENT.split(", ")]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def answer(table: pa.Table) -> pa.Table:
        docs = np.repeat(joined(table["docs"], "<i8"), joined(table["lengths"], "<u4"))
        order = np.argsort(docs, kind="stable")
        docs, hashes, checks = docs[order], joined(table["hashes"], "<u8")[order], joined(table["checks"], "<u4")[order]
        later, _ = _later(hashes, checks, docs)
        known = np.repeat(joined(table["known_docs"], "<i8"), joined(table["known_lengths"], "<u4"))
        docs = np.concatenate([docs[later], known])
        hashes = np.concatenate([hashes[later], joined(table["known_hashes"], "<u8")])
        checks = np.concatenate([checks[later], joined(table["known_checks"], "<u4")])
        order = np.argsort(docs, kind="stable")
        docs, hashes, checks = docs[order], hashes[order], checks[order]
        parts = by_bucket((docs % n_buckets).astype(np.uint32))
        rows = [(part, *_packed(hashes[at], checks[at], docs[at])) for part, at in parts]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "docs", "lengths", "hashes", "checks"])

    def gather(table: pa.Table) -> pa.Table:
        docs = np.repeat(joined(table["docs"], "<i8"), joined(table["lengths"], "<u4"))
        order = np.argsort(docs, kind="stable")
        docs, hashes, checks = docs[order], joined(table["hashes"], "<u8")[order], joined(table["checks"], "<u4")[order]
        starts = run_starts(docs)
        spans = list(zip(starts, [*starts[1:], len(hashes)]))
        keys = {name: pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for name, values in (("windows", hashes), ("checks", checks))}
        return pa.table({"doc_id": pa.array(docs[starts], pa.int64()), **keys})

    named = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answers = named.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(answer, ANSWERED)
    return answers.groupBy("part").applyInArrow(gather, "doc_id long, windows binary, checks binary")


def drop_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """``documents`` with ``text`` reduced to the words that stay, joined by single
    spaces, plus ``n_words`` (before), ``n_removed`` and ``spans``.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller ``doc_id``; windows are judged on the input.
    ``spans`` lists the maximal removed stretches as (first word, number of
    words). Texts of fewer words than a window, null texts (which become
    empty) and documents without an id lose nothing; rows that share an id
    count as one document.
    """
    documents = documents.drop("n_words", "n_removed", "spans")
    found = stored(repeated_windows(documents, width), "repeated-windows")
    found = found.select(*[F.col(c).alias(f"__{c}") for c in found.columns])
    marked = documents.join(found, documents["doc_id"] == found["__doc_id"], "left").drop("__doc_id")
    spans = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("words", T.LongType())]))
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("spans", spans)]
    schema = T.StructType([*documents.schema, *added])
    span_kind = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["text"].cast(pa.binary()), batch["__windows"], batch["__checks"]
            rows = [_without(*row, width) for row in zip(*(c.to_pylist() for c in columns))]
            texts, n_words, n_removed, removed = zip(*rows) if rows else [()] * 4
            new = {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "spans": pa.array(removed, span_kind),
            }
            yield pa.record_batch([new[c] if c in new else batch[c] for c in schema.names], names=schema.names)

    return marked.mapInArrow(clean, schema)


def _without(text: bytes | None, windows: bytes | None, checks: bytes | None, width: int) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    text = text or b""
    if not windows:
        parts = [part.split() for part in slices(text)]
        return b" ".join(b" ".join(p) for p in parts if p), sum(map(len, parts)), 0, []
    own, own_checks = window_keys(text, width)
    repeated = np.isin(own, np.frombuffer(windows, "<u8")) & np.isin(own_checks, np.frombuffer(checks, "<u4"))
    n_words = len(own) + width - 1
    gone = covered(repeated, width, n_words)
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    kept, at = [], 0
    for part in slices(text):
        words = part.split()
        stay = [w for w, g in zip(words, gone[at : at + len(words)].tolist()) if not g]
        at += len(words)
        if stay:
            kept.append(b" ".join(stay))
    return b" ".join(kept), n_words, int(gone.sum()), [(int(a), int(b - a)) for a, b in edges]


@tidied
def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word counts and a SHA-256 of the words that stay."""
    cleaned = drop_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
