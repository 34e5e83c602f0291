"""The probability of documents under a subword unigram model.

The subwords are those of a public tokenizer; their probabilities come from the
training documents. A word can be cut into subwords in many ways, and its
probability is the sum over all of them, computed by a forward recursion in log
space. A plain word-count model gives a base score to compare with.

Word counts of a whole corpus fit neither one task nor a broadcast. Documents
are dealt to groups; a group asks for the counts of its distinct words only, so a
word that stands in every document is asked for once per group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.blocks import bucket_count, bucket_of, by_bucket, joined
from polytally.llm.memory import of_worker
from polytally.llm.quality_rules import Pieces
from polytally.llm.tables import read_documents, stored
from polytally.llm.vocabularies import vocabulary
from polytally.llm.words import slices, word_hashes

SPACE = "▁"
MOST_WORDS = 1_500_000
# The hash of a string with a space in it, which no word can have.
END = np.array([xxhash.xxh3_64_intdigest(b"end of text")], np.uint64)
ASKED = "bucket int, part int, hashes binary, counts binary"
TOLD = "part int, hashes binary, counts binary, tokens long, words long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Lattice:
    """Natural-log probabilities of words, summed over all their segmentations."""

    def __init__(self, counts: dict[str, int], byte_counts: list[int], ends: int, smoothing: float = 0.5):
        size = sum(counts.values()) + sum(byte_counts) + ends + smoothing * (len(counts) + 257)
        prob = lambda n: log((n + smoothing) / size)
        self.pieces = {piece: prob(n) for piece, n in counts.items()}
        self.bytes = [prob(n) for n in byte_counts]
        self.end = prob(ends)
        # Every beginning of a piece is a key; those that are no pieces weigh 0.
        self.starts = {piece[:k]: 0.0 for piece in counts for k in range(1, len(piece))} | self.pieces
        self.characters: dict[str, float] = {}
        self.known: dict[bytes, float] = {}

    def _character(self, character: str) -> float:
        """A character written as its bytes."""
        weight = self.characters[character] = sum(self.bytes[b] for b in character.encode("utf-8", "replace"))
        return weight

    def word(self, word: bytes) -> float:
        text = SPACE + word.decode("utf-8", "replace")
        starts, characters, size = self.starts, self.characters, len(text)
        ways: list[list[float]] = [[] for _ in range(size + 1)]
        before = 0.0
        for start in range(size):
            character = text[start]
            # Any character can also be written as its bytes.
            ways[start + 1].append(before + (characters.get(character) or self._character(character)))
            for end in range(start + 1, size + 1):
                weight = starts.get(text[start:end])
                if weight is None:
                    break
                if weight:
                    ways[end].append(before + weight)
            found = ways[start + 1]
            if len(found) == 1:
                before = found[0]
            else:
                most = max(found)
                before = most + log(sum([exp(way - most) for way in found]))
            ways[start + 1] = []
        return before

    def text(self, text: bytes) -> float:
        """The log10 probability of a lower-cased text, its end included."""
        total, known = self.end, self.known
        for part in slices(text):
            words = part.split()
            new = set(words).difference(known)
            if len(known) + len(new) > MOST_WORDS:
                known.clear()
                new = set(words)
            for word in new:
                known[word] = self.word(word)
            total += sum(map(known.__getitem__, words))
        return total / log(10)


def piece_counts(texts: DataFrame, model: bytes) -> list[tuple[int, int]]:
    """How often the tokenizer uses each of its pieces: at most one row per piece."""
    content = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = of_worker(Pieces, content.value)
        total = np.zeros(len(pieces.is_byte), np.int64)
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch["text"].cast(pa.binary()).to_pylist():
                for part in slices((text or b"").lower()):
                    words.update(part.split())
            listed = list(words)
            for at in range(0, len(listed), 10_000):
                some = listed[at : at + 10_000]
                ids, lengths = pieces.encode_each(some)
                weights = np.repeat([words[w] for w in some], lengths)
                total += np.bincount(ids, weights, len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.record_batch({"piece": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    return [tuple(r) for r in texts.mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect()]


def train(texts: DataFrame, model: bytes) -> Lattice:
    """Piece probabilities from the training ``texts``; pieces never used keep a small one."""
    found = dict(piece_counts(texts, model))
    processor = Pieces(model).model
    counts, byte_counts = {}, [0] * 256
    for i in range(processor.get_piece_size()):
        if processor.is_byte(i):
            byte_counts[int(processor.id_to_piece(i)[3:5], 16)] = found.get(i, 0)
        elif not (processor.is_control(i) or processor.is_unknown(i)):
            counts[processor.id_to_piece(i)] = found.get(i, 0)
    return Lattice(counts, byte_counts, texts.count())


def score(documents: DataFrame, held_out: Column, model: bytes) -> DataFrame:
    """Scores of all documents (``doc_id``, ``text``) from those not ``held_out``.

    Returns one row per input row: ``n_tokens`` (words and one end token),
    ``n_known`` (tokens that occur in training), ``train_tokens``, and the log10
    probabilities ``base_score`` (word counts with 0.5 added) and ``score``.
    A null text is an empty one: its end token alone.
    """
    spark = documents.sparkSession
    n_parts = bucket_count(documents)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    lattice = spark.sparkContext.broadcast(train(texts.where(~F.col("held_out")).select("text"), model))
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_parts)).cast("int"))

    def tokens(text: bytes | None) -> np.ndarray:
        return np.concatenate([word_hashes((text or b"").lower()), END])

    def ask(table: pa.Table) -> pa.Table:
        """The part's distinct words with their training counts, dealt to buckets."""
        words, weights = [], []
        for text, out in zip(table["text"].cast(pa.binary()), table["held_out"].to_pylist()):
            own = tokens(text.as_py())
            words.append(own)
            weights.append(np.full(len(own), not out))
        hashes, back = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(back, np.concatenate(weights), len(hashes)).astype(np.int64)
        part = table["part"][0].as_py()
        rows = [(b, part, hashes[at].tobytes(), counts[at].tobytes()) for b, at in by_bucket(bucket_of(hashes, n_parts))]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "part", "hashes", "counts"])

    def tell(table: pa.Table) -> pa.Table:
        """The corpus counts of every part's words; the bucket's own sums on its first row."""
        hashes, back = np.unique(joined(table["hashes"], "<u8"), return_inverse=True)
        counts = np.bincount(back, joined(table["counts"], "<i8"), len(hashes)).astype(np.int64)
        told = np.split(counts[back], np.cumsum([len(h) // 8 for h in table["hashes"].to_pylist()])[:-1])
        rest = [0] * (table.num_rows - 1)
        return pa.table(
            {
                "part": table["part"],
                "hashes": table["hashes"],
                "counts": pa.array([t.tobytes() for t in told], pa.binary()),
                "tokens": pa.array([int(counts.sum()), *rest], pa.int64()),
                "words": pa.array([int((counts > 0).sum()), *rest], pa.int64()),
            }
        )

    told = stored(texts.groupBy("part").applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(tell, TOLD), "word-counts")
    n, v = told.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def compute(table: pa.Table, counts: pa.Table) -> pa.Table:
        hashes = joined(counts["hashes"], "<u8")
        order = np.argsort(hashes)
        hashes, known = hashes[order], joined(counts["counts"], "<i8")[order]
        weights = np.log10((known + 0.5) / (n + 0.5 * (v + 1)))
        rows = []
        for text in table["text"].cast(pa.binary()):
            text = (text.as_py() or b"").lower()
            at = np.searchsorted(hashes, tokens(text))
            rows.append((len(at), int((known[at] > 0).sum()), float(weights[at].sum()), lattice.value.text(text)))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([table["doc_id"], table["held_out"], *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=[f.split()[0] for f in SCORES.split(", ")])

    told = told.select("part", "hashes", "counts")
    scored = texts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(compute, SCORES)
    return scored.withColumn("train_tokens", F.lit(n).cast("long"))


def document_likelihood(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out of the training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    model = vocabulary(tokenizer_dir, "piece_bpe_32k.model")
    return score(read_documents(spark, tables_dir), fold == 1, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
