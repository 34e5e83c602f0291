"""Rearranging documents so that a model learns to fill in a missing middle.

A document is a piece table: a list of descriptors, each a span of an immutable
buffer. Two cuts split the text's descriptor into prefix, middle and suffix; an
arrangement orders them among the sentinels, which are spans of a buffer of
their own. The text is never copied for this: hashes run over the descriptors,
and the output is joined once.

Restoring works the same way on the output: it is cut at its sentinels, and the
inverse arrangement of the pieces between them is the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polytally.llm.tables import read_documents

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (SENTINELS[at : at + 3] for at in (0, 3, 6))
# The parts of each form in output order, each behind its sentinel. Parts are
# numbered as they stand in the text: prefix 0, middle 1, suffix 2.
FORMS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
CHUNK = 1 << 20
FIELDS = {
    "n": T.LongType(),
    "form": T.StringType(),
    "prefix_chars": T.LongType(),
    "middle_chars": T.LongType(),
    "output": T.StringType(),
    "output_sha256": T.StringType(),
    "restored_sha256": T.StringType(),
}


@dataclass(frozen=True)
class Piece:
    """A span of an immutable buffer."""

    buffer: bytes
    start: int
    end: int

    def split(self, *cuts: int) -> list[Piece]:
        """The pieces between ascending ``cuts``, which are places in the buffer."""
        edges = [self.start, *cuts, self.end]
        return [Piece(self.buffer, low, high) for low, high in zip(edges, edges[1:])]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def sentinel(mark: bytes) -> Piece:
    at = SENTINELS.index(mark)
    return Piece(SENTINELS, at, at + len(mark))


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def characters(text: bytes) -> np.ndarray:
    """How many code points begin in each ``CHUNK`` of a UTF-8 text."""
    parts = (np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at) for at in range(0, len(text), CHUNK))
    return np.array([np.count_nonzero((part & 0xC0) != 0x80) for part in parts], np.int64)


def place(text: bytes, counts: np.ndarray, n: int) -> int:
    """The byte at which code point ``n`` (from 0) begins; the end if there is none."""
    before = np.cumsum(counts)
    chunk = int(np.searchsorted(before, n, side="right"))
    if chunk == len(counts):
        return len(text)
    at = chunk * CHUNK
    codes = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at)
    return at + int(np.flatnonzero((codes & 0xC0) != 0x80)[n - (before[chunk] - counts[chunk])])


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    return [piece for mark, part in FORMS[form] for piece in (sentinel(mark), parts[part])]


def restored(output: bytes, form: str) -> list[Piece]:
    """The pieces of the original text, found in an output of the given form."""
    if form == "plain":
        return [whole(output)]
    at, cuts = 0, []
    for mark, _ in FORMS[form]:
        at = output.index(mark, at)
        cuts += [at, at + len(mark)]
        at += len(mark)
    found = dict(zip((part for _, part in FORMS[form]), whole(output).split(*cuts)[2::2]))
    return [found[part] for part in sorted(found)]


def infill(text: bytes, doc_id: int | None, seed: int, plain: int, suffix_first: int) -> tuple:
    """The values of ``FIELDS`` for one text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, keep, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    counts = characters(text)
    n = int(counts.sum())
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or keep % 100 >= 100 - plain:
        form, pieces, sizes = "plain", [whole(text)], (None, None)
    else:
        form = "spm" if order % 100 < suffix_first else "psm"
        low, high = sorted((first % (n + 1), second % (n + 1)))
        parts = whole(text).split(place(text, counts, low), place(text, counts, high))
        pieces, sizes = arranged(parts, form), (low, high - low)
    output = joined(pieces)
    return (n, form, *sizes, output, sha256(pieces), sha256(restored(output, form)))


def with_infilling(documents: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``documents`` with the ``output`` to train on and what was done to get it.

    ``plain`` percent of the texts, empty ones (null counts as empty) and those
    that hold a sentinel stay as they are, with form ``plain`` and no sizes. Of
    the others, ``suffix_first`` percent get form ``spm``, the rest ``psm``. Cuts
    are uniform over code points; they depend on ``seed`` and ``doc_id`` alone,
    so rows that share an id, or have none, are cut by the same numbers.

    New columns: ``n`` (code points of the text), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output``, ``output_sha256`` and ``restored_sha256``, the
    hash of the text that the output gives back. They replace own columns of
    these names; all others stay.
    """
    documents = documents.drop(*FIELDS)
    schema = T.StructType([*documents.schema, *(T.StructField(name, kind) for name, kind in FIELDS.items())])
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            rows = [infill(t.as_py() or b"", i, seed, plain, suffix_first) for t, i in zip(texts, batch["doc_id"].to_pylist())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            new = [pa.array(c, k) for c, k in zip(columns, kinds)]
            new[4] = new[4].view(pa.string())
            yield pa.record_batch([*batch.columns, *new], names=schema.names)

    return documents.mapInArrow(run, schema)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and hashes of every document's fill-in-the-middle output."""
    documents = read_documents(spark, tables_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_infilling(documents).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
