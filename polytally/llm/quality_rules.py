"""Rejecting documents on which a public tokenizer behaves unusually.

Ordinary text of a language takes a typical number of characters per token, few
byte-fallback tokens and a typical token entropy. Markup, tables, character
noise and repetition do not. The bands are set per language from the corpus
itself, around the median, so they need no hand-tuned figure for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polytally.llm.memory import WordMemory, of_worker
from polytally.llm.tables import few_rows, read_documents, stored
from polytally.llm.vocabularies import vocabulary
from polytally.llm.words import OTHER_MULTIPLIER, SLICE_BYTES, SPACES, covered, slices, window_hashes

SYMBOLS = b"#*$%&|<>"
# White space, and bytes 10xxxxxx, which continue a character.
NO_CHARACTERS = bytes([*SPACES, *range(0x80, 0xC0)])
# Bytes of remembered words and ids.
MEMORY = 24_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["chars_per_token", "byte_share", "token_entropy"]
# Tokens over which entropy is taken: it depends on length, so all texts need the same.
ENTROPY_WINDOW = 128
NO_TOKEN = np.uint32(0xFFFFFFFF)
# How far from its language's median a document may lie, in median deviations.
# Deviations shrink with the root of a text's length, so they are scaled by it. Past
# MOST_TOKENS they no longer do: long texts differ by subject and style, not by chance.
MOST_TOKENS = 4096
DEVIATIONS = {"chars_per_token": 5.5, "byte_share": 8.0, "token_entropy": 16.0}
LEAST_DEVIATION = {"chars_per_token": 0.25, "byte_share": 0.25, "token_entropy": 0.5}


class Pieces:
    """Token ids of words under a SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.memory = WordMemory(self._encode, MEMORY)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        ids = self.model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1) if words else []
        data = np.fromiter(chain.from_iterable(ids), np.uint32).tobytes()
        ends = [4 * end for end in accumulate(map(len, ids))]
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def encode_each(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words, and how many each word has."""
        ids = list(self.memory.ids(words))
        return np.frombuffer(b"".join(ids), np.uint32), [len(i) // 4 for i in ids]


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of ``SLICE_BYTES`` at most; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > SLICE_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encoded_words(texts: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has, every word's hash and number of tokens, and all
    tokens. A word that several texts share is looked up once."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string(), safe=False))
    words = lists.flatten()
    # White space at either end of a text leaves an empty word there.
    real = pc.binary_length(words).to_numpy() > 0
    owners = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[real]
    coded = words.filter(pa.array(real)).dictionary_encode()
    distinct, codes = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    ids, sizes = pieces.encode_each(distinct)
    sizes = np.array(sizes, np.int64)
    lengths = sizes[codes]
    # Where a word's ids begin, less where its tokens do.
    shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(lengths) - lengths)
    tokens = ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]
    return np.bincount(owners, minlength=len(texts)), hashes[codes], lengths, tokens


def repeated_words(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """How many words of each text lie in three-word windows that the text repeats."""
    owners = np.repeat(np.arange(len(n_words)), n_words)
    inside = np.flatnonzero(owners[2:] == owners[:-2])
    # Equal windows of different texts get different keys.
    keys = window_hashes(hashes, 3)[inside] + owners[inside].astype(np.uint64) * OTHER_MULTIPLIER
    windows = pa.array(keys).dictionary_encode().indices.to_numpy()
    often = inside[np.bincount(windows)[windows] > 1]
    starts = np.zeros(len(hashes), bool)
    starts[often] = True
    return np.bincount(owners[covered(starts, 3, len(hashes))], minlength=len(n_words))


def entropy_shares(tokens: np.ndarray, n_tokens: np.ndarray) -> list[float]:
    """Each text's token entropy as a share of what its tokens could reach, averaged
    over windows of ``ENTROPY_WINDOW`` tokens that cover the text. Windows overlap
    where the length is no multiple; a shorter text is one window. Every text has tokens."""
    sizes = np.minimum(n_tokens, ENTROPY_WINDOW)
    n_windows = -(-n_tokens // sizes)
    owners = np.repeat(np.arange(len(n_tokens)), n_windows)
    turn = np.arange(len(owners)) - (np.cumsum(n_windows) - n_windows)[owners]
    step = (n_tokens - sizes) / np.maximum(n_windows - 1, 1)
    starts = (np.cumsum(n_tokens) - n_tokens)[owners] + (turn * step[owners]).round().astype(np.int64)
    # Windows of short texts are filled up with a number above all tokens.
    filled = np.concatenate([tokens, np.full(ENTROPY_WINDOW, NO_TOKEN)])
    windows = np.lib.stride_tricks.sliding_window_view(filled, ENTROPY_WINDOW)[starts]
    windows[np.arange(ENTROPY_WINDOW) >= sizes[owners][:, None]] = NO_TOKEN
    windows.sort(axis=1)
    first = np.ones(windows.shape, bool)
    first[:, 1:] = windows[:, 1:] != windows[:, :-1]
    at = np.flatnonzero(first)
    n, real = np.diff(at, append=windows.size), windows.ravel()[at] != NO_TOKEN
    n, of = n[real], owners[at[real] // ENTROPY_WINDOW]
    ends = np.cumsum(np.bincount(of, minlength=len(n_tokens))).tolist()
    bits = n * np.log2(n)
    sums = np.array([bits[start:end].sum() for start, end in zip([0, *ends], ends)])
    most = np.log2(sizes)
    return ((most - sums / (n_windows * sizes)) / np.maximum(1.0, most)).tolist()


def measure(texts: list[bytes], pieces: Pieces) -> list[tuple]:
    """Each text's counts (``COUNTS``) and tokenizer rates (``RATES``; null without words)."""
    rows = []
    for run in blocks(texts):
        parts = [run] if len(run) > 1 else [[part] for part in slices(run[0])]
        n_words, hashes, lengths, tokens = zip(*(encoded_words(part, pieces) for part in parts))
        n_words = np.sum(n_words, axis=0)
        hashes, lengths, tokens = map(np.concatenate, (hashes, lengths, tokens))
        owners = np.repeat(np.arange(len(run)), n_words)
        n_tokens = np.bincount(owners, lengths, len(run)).astype(np.int64)
        n_bytes = np.bincount(np.repeat(np.arange(len(run)), n_tokens)[pieces.is_byte[tokens]], minlength=len(run))
        some = n_tokens > 0
        shares = iter(entropy_shares(tokens, n_tokens[some]))
        counted = zip(run, n_words.tolist(), repeated_words(hashes, n_words).tolist(), n_tokens.tolist(), n_bytes.tolist())
        for text, words, repeated, size, in_bytes in counted:
            characters = len(text.translate(None, NO_CHARACTERS))
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            lines = [line for line in text.split(b"\n") if line.strip()]
            found = (words, characters, symbols, len(lines) - len(set(lines)), repeated)
            rates = (characters / size, in_bytes / size, next(shares)) if size else (None, None, None)
            rows.append((*found, *rates))
    return rows


def measured(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with the columns of :func:`measure`; a null text counts as empty."""
    content = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(*COUNTS, *RATES)
    fields = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in RATES]
    schema = T.StructType([*documents.schema, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = of_worker(Pieces, content.value)
        for batch in few_rows(batches):
            rows = measure([text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()], pieces)
            columns = zip(*rows) if rows else [[]] * len(fields)
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(RATES)
            new = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.record_batch([*batch.columns, *new], names=schema.names)
        # The worker process may serve other stages next.
        pieces.memory.forget()

    return documents.mapInArrow(run, schema)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in three-word windows that repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_verdict(measures: DataFrame, language: str = "lang") -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``.

    Each language (null is one of its own) gets a band per rate around its
    median: ``DEVIATIONS`` times the median deviation, which is taken, like the
    document's own, times the root of its number of tokens (``MOST_TOKENS`` at
    most, so the band of long texts stays open). Documents that fail the base
    rules do not shape the bands. ``measures`` is read three times and should be
    a stored table.
    """
    names = measures.columns
    rows = measures.withColumn("base_failed", base_failed()).withColumn(
        "__lang", F.coalesce(F.concat(F.lit("="), language), F.lit(""))
    )
    root = F.sqrt(F.least(F.col("word_chars") / F.col("chars_per_token"), F.lit(float(MOST_TOKENS))))

    def medians(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
        found = [F.percentile_approx(value, 0.5, 1000).alias(name) for name, value in columns.items()]
        return F.broadcast(table.where("NOT base_failed").groupBy("__lang").agg(*found))

    rows = rows.join(medians(rows, {f"__{c}": F.col(c) for c in RATES}), "__lang", "left")
    distance = {c: F.abs(F.col(c) - F.col(f"__{c}")) * root for c in RATES}
    rows = rows.join(medians(rows, {f"__{c}_off": distance[c] for c in RATES}), "__lang", "left")
    inside = ~F.col("base_failed")
    for c in RATES:
        inside &= distance[c] <= DEVIATIONS[c] * F.greatest(F.lit(LEAST_DEVIATION[c]), f"__{c}_off")
    return rows.withColumn("kept", F.coalesce(inside, F.lit(False))).select(*names, "base_failed", "kept")


def document_quality(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's counts, tokenizer rates and verdict."""
    documents = read_documents(spark, tables_dir).select("doc_id", "lang", "text")
    measures = measured(documents, vocabulary(tokenizer_dir, "piece_bpe_32k.model")).drop("text")
    verdicts = with_verdict(stored(measures, "quality-measures"))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", *RATES, "lang")
