"""Packing tokenised documents into fixed-length training sequences.

All documents, each closed by an end token, form one long stream that is cut
every ``length`` tokens. The first pass encodes each partition's documents and
counts their tokens as it goes; running totals over the partitions' sums give
every document its place in the stream. The second pass reads the stored ids
and cuts them where their places say. Nothing but the partition sums is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.llm.memory import of_worker
from polytally.llm.tables import few_rows, read_documents, stored
from polytally.llm.vocabularies import WordIds, vocabulary

ENCODED = "doc_id long, part int, before long, tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECE_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def pack(documents: DataFrame, tokenizer: bytes, end_id: int, length: int = 4096) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``).

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers;
    ``start`` counts the document's tokens before it, ``doc_tokens`` all of
    them, end token included; ``sequence_id`` and ``offset`` say where the
    piece lies. Only the last sequence is not full. A null or empty text is its
    end token alone. Repeated rows and rows without an id are documents like
    any other. The stream follows the order in which the input is read.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = of_worker(WordIds, content.value), TaskContext.get().partitionId(), 0
        end = encoder.pack(end_id)
        for batch in few_rows(batches):
            ids = [encoder.encode(text or b"") + end for text in batch["text"].to_pylist()]
            tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // len(end)
            sums = before + np.cumsum(tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": pa.array(np.full(len(ids), part), pa.int32()),
                    "before": pa.array(sums - tokens),
                    "tokens": pa.array(tokens),
                    "ids": pa.array(ids, pa.binary()),
                }
            )
            before = int(sums[-1]) if len(sums) else before

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = of_worker(WordIds, content.value).kind
        for batch in few_rows(batches):
            rows = []
            for doc_id, place, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "place", "ids"))):
                ids = np.frombuffer(data, kind).astype("<u4").tobytes()
                tokens, start = len(ids) // 4, 0
                while start < tokens:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, tokens - start)
                    rows.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], tokens, sequence, offset))
                    start += size
                if len(rows) >= 2000:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)

    data = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    encoded = stored(data.mapInArrow(encode, ENCODED), "token-ids")
    parts = encoded.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    # One small row per partition of the input.
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("place", F.col("offset") + F.col("before"))
    return placed.select("doc_id", "place", "ids").mapInArrow(cut, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, PIECE_KINDS)], names=names)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = vocabulary(tokenizer_dir, "word_bpe_49k.json")
    return pack(read_documents(spark, tables_dir), tokenizer, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
