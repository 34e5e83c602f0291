"""A toxicity score learned from labelled documents by a factorization machine.

A text is the set of its terms, each hashed to ``BUCKET_BITS`` bits. Every
term has a weight, and every pair of terms adds the product of their factors, so
the model can tell an insult aimed at a group from either word alone, which a sum
of weights can't.

The terms that say most about the label are counted with Spark over the labelled
sample; the machine itself has a few hundred terms and is fitted in one task on a
sample of bounded size. Scoring runs over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.tables import read_documents, stored
from polytally.llm.words import slices

BUCKET_BITS = 20
# Words count by their first bytes too, in steps of how often these are met.
BEGINNING = 5
MET = (1, 2, 3, 5, 8)
TERMS = 512
# Evidence that a term needs, as a log-likelihood ratio: chance hardly gives more among a million terms.
LEAST_EVIDENCE = 12.0
FACTORS = 8
EPOCHS = 30
BATCH = 256
RATE = 0.02
SHRINK = 1e-5
LEAST_SEEN = 0.2
MOST_LABELLED = 16_384
# A-Z become lower-case; other ASCII characters than letters part terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> np.ndarray:
    """The distinct hashed terms of a whole text, in ascending order.

    Terms are the words, the words' beginnings (which inflected forms share) with
    how often they are met, and the order of magnitude of the text's length.
    """
    words: set[bytes] = set()
    beginnings: Counter[bytes] = Counter()
    for part in slices(text):
        found = part.translate(FOLD).split()
        words.update(found)
        beginnings.update([word[:BEGINNING] for word in found])
    n = np.fromiter(beginnings.values(), np.int64, len(beginnings))
    starts = np.fromiter(map(xxhash.xxh3_64_intdigest, beginnings), np.uint64, len(beginnings))
    length = int(n.sum()).bit_length()
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.array([xxhash.xxh3_64_intdigest(bytes([length]))], np.uint64)]
    hashes += [starts[n >= least] * np.uint64(2 * least + 1) for least in MET]
    return np.unique(np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def sketch(found: np.ndarray) -> int:
    """A number that near copies mostly share: the least terms under four orders."""
    if not len(found):
        return 0
    orders = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
    least = (found.astype(np.uint32)[:, None] * orders ^ orders >> 7).min(axis=0)
    return xxhash.xxh3_64_intdigest(least.tobytes()) >> 1


@dataclass
class Machine:
    """``chosen`` terms (ascending) with weights and factors, and a constant."""

    chosen: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    constant: float

    def present(self, rows: list[np.ndarray]) -> np.ndarray:
        """A row per text: 1 for each chosen term that it holds."""
        x = np.zeros((len(rows), len(self.chosen)), np.float32)
        for k, own in enumerate(rows):
            x[k, np.isin(self.chosen, own, assume_unique=True)] = 1
        return x

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities: each pair of terms counts once, as half of what the
        squared sum of factors has beyond the sum of squares."""
        pairs = ((x @ self.factors) ** 2 - x @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.constant + x @ self.weights + pairs, -30, 30)))

    def fit(self, x: np.ndarray, labels: np.ndarray, seed: int) -> None:
        """Adam steps on the logistic loss over shuffled batches. Each time a text
        shows only a part of its terms, so that one telling term is enough."""
        random = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.constant = float(np.log(share / (1 - share)))
        self.weights = np.zeros(x.shape[1])
        self.factors = random.normal(0, 0.05, (x.shape[1], FACTORS))
        moments = [[0.0, 0.0] for _ in range(3)]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(x))
            for at in range(0, len(x), BATCH):
                rows = x[order[at : at + BATCH]]
                rows = rows * (random.random(rows.shape) < random.uniform(LEAST_SEEN, 1, (len(rows), 1)))
                off = (self.scores(rows) - labels[order[at : at + BATCH]]) / len(rows)
                sums = rows @ self.factors
                slopes = [
                    off.sum(),
                    off @ rows + SHRINK * self.weights,
                    rows.T @ (off[:, None] * sums) - self.factors * (off @ rows)[:, None] + SHRINK * self.factors,
                ]
                step += 1
                for k, (moment, slope) in enumerate(zip(moments, slopes)):
                    moment[0] = 0.9 * moment[0] + 0.1 * slope
                    moment[1] = 0.99 * moment[1] + 0.01 * slope**2
                    move = RATE * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
                    if k == 0:
                        self.constant -= float(move)
                    elif k == 1:
                        self.weights = self.weights - move
                    else:
                        self.factors = self.factors - move


def telling_terms(labelled: DataFrame) -> np.ndarray:
    """Up to ``TERMS`` terms whose presence says most about the label, by the
    log-likelihood ratio of their counts."""
    n, positive = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = labelled.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("label").alias("n"), F.sum("label").alias("hits"))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = positive / max(1, n)
    hits, misses = F.col("hits"), F.col("n") - F.col("hits")
    rest_hits, rest_misses = F.lit(positive) - hits, F.lit(n - positive) - misses
    others = F.lit(n) - F.col("n")
    ratio = part(hits, F.col("n") * share) + part(misses, F.col("n") * (1 - share)) + part(rest_hits, others * share) + part(rest_misses, others * (1 - share))
    # The last digits of a sum depend on the order of its rows.
    telling = counts.select("term", F.round(ratio, 6).alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE)
    best = telling.orderBy(F.desc("evidence"), "term").limit(TERMS)
    return np.array(sorted(row.term for row in best.select("term").collect()), np.int32)


def with_terms(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``label``, ``terms`` and ``sketch`` of labelled ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py() or b"") for t in batch["text"].cast(pa.binary())]
            columns = [batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.int32())), pa.array(map(sketch, found), pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "label", "terms", "sketch"])

    return documents.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label double, terms array<int>, sketch long")


def trained(documents: DataFrame, most_labelled: int = MOST_LABELLED, seed: int = 0) -> Machine:
    """A machine for ``documents`` with ``doc_id``, ``text`` and a ``label`` from 0 to 1.

    At most about ``most_labelled`` of them are used, chosen by a hash of their
    ids. Near copies count once, with their mean label. Without any labels every
    score is 0.5.
    """
    one_in = max(1.0, documents.count() / most_labelled)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) / one_in))
    once = with_terms(sample).groupBy("sketch").agg(F.avg("label").alias("label"), F.max_by("terms", F.struct("doc_id", "terms")).alias("terms"))
    labelled = stored(once, "labelled-terms")
    machine = Machine(telling_terms(labelled), np.zeros(0), np.zeros((0, FACTORS)), 0.0)
    if not len(machine.chosen):
        share = labelled.agg(F.avg("label")).first()[0]
        machine.weights, machine.factors = np.zeros(0), np.zeros((0, FACTORS))
        machine.constant = 0.0 if share is None else float(np.log(np.clip(share, 0.01, 0.99) / (1 - np.clip(share, 0.01, 0.99))))
        return machine

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("sketch")
        x = machine.present([np.array(t, np.int32) for t in table["terms"].to_pylist()])
        machine.fit(x, table["label"].to_numpy(), seed)
        found = [machine.weights, machine.factors, np.array([machine.constant])]
        return pa.table({"part": pa.array(range(3), pa.int32()), "numbers": pa.array([f.astype("<f8").tobytes() for f in found])})

    numbers = dict(labelled.groupBy().applyInArrow(fit, "part int, numbers binary").collect())
    machine.weights, constant = np.frombuffer(numbers[0]), np.frombuffer(numbers[2])
    machine.factors, machine.constant = np.frombuffer(numbers[1]).reshape(-1, FACTORS), float(constant[0])
    return machine


def with_toxicity(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null one counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            x = machine.present([terms(t.as_py() or b"") for t in batch["text"].cast(pa.binary())])
            yield pa.record_batch([batch["doc_id"], pa.array(machine.scores(x), pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the ids is held out of the learning.

    Conflicting or repeated labels of a document count once, as their mean.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic IS NOT NULL").where(fold != 0)
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("toxic").alias("label"))
    machine = trained(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(labels, "doc_id"))
    found = with_toxicity(documents, machine)
    return found.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
