"""A quality score learned from labelled documents.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, so ridge
regression on them separates classes that no straight line does. Partitions sum
their normal equations, whose size depends only on the number of features, and
the solution is calibrated to probabilities by isotonic regression on labelled
documents that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.tables import read_documents, stored
from polytally.llm.words import covered, window_hashes, word_hashes

FEATURES = 256
WIDTH = 4.0
RIDGE = 1e-3
STEPS = 1000
N_STATISTICS = 16


def statistics(text: bytes) -> list[float]:
    """Length, character classes, word variety, repetition and line shape of a text."""
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    hashes = word_hashes(text)
    n = len(hashes)
    words = max(1, n)
    _, back, counts = np.unique(window_hashes(hashes, 3), return_inverse=True, return_counts=True)
    repeated = covered(counts[back] > 1, 3, n).sum() if n > 2 else 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper, lower, digits = codes[65:91].sum(), codes[97:123].sum(), codes[48:58].sum()
    spaces = codes[9:14].sum() + codes[32]
    marks = codes[33:127].sum() - upper - lower - digits
    ends = codes[33] + codes[44] + codes[46] + codes[63]
    return [
        np.log1p(n),
        np.log1p(len(lines)),
        (size - spaces) / words,
        upper / size,
        digits / size,
        (marks - ends) / words,
        ends / words,
        codes[33] / words,
        codes[124] / words,
        codes[128:].sum() / size,
        len(np.unique(hashes)) / words,
        np.sqrt(len(np.unique(hashes))) / np.log(words + 2),
        repeated / words,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(len(text) / max(1, len(lines))),
        max(map(len, lines), default=0) / size,
    ]


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``stats`` of every text (null: of an empty one)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "stats": pa.array(rows, pa.list_(pa.float64()))})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class Model:
    """Scores statistics: standardised, projected, weighted, then calibrated."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 0
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.seed)
        directions = random.normal(0, 1 / WIDTH, (len(self.mean), FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(stats), self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(labelled: DataFrame, model: Model) -> np.ndarray:
    """Sums of feature products, with the label as last column. One row of the
    matrix is one group, so no task gathers more than a vector per partition."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch["stats"]))
                sums += x.T @ np.hstack([x, batch["label"].to_numpy()[:, None]])
        yield pa.record_batch({"line": pa.array(range(len(sums)), pa.int32()), "sums": pa.array([s.tobytes() for s in sums])})

    def total(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s) for s in table["sums"].to_pylist())
        return pa.table({"line": table["line"][:1], "sums": pa.array([sums.tobytes()])})

    kind = "line int, sums binary"
    rows = labelled.select("stats", "label").mapInArrow(partial, kind).groupBy("line").applyInArrow(total, kind).collect()
    found = np.zeros((FEATURES + 1, FEATURES + 2))
    for line, sums in rows:
        found[line] = np.frombuffer(sums)
    return found


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit to mean ``labels`` at ascending ``scores``: block centres and values."""
    blocks: list[list[float]] = []
    for score, label, n in zip(scores, labels, counts):
        blocks.append([score * n, label * n, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit(labelled: DataFrame, calibration: Column, seed: int = 0) -> Model:
    """A model for rows of ``stats`` and ``label`` (0 or 1); rows where
    ``calibration`` holds set the probabilities only. Without any labels every
    score is 0.5."""
    spread = [f(F.col("stats")[i]) for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop)]
    moments = np.array([v or 0.0 for v in labelled.agg(*spread).first()]).reshape(-1, 2)
    model = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-6), seed)
    sums = _normal_equations(labelled.where(~calibration), model)
    x, y = sums[:, :-1], sums[:, -1]
    model.weights = np.linalg.solve(x + RIDGE * max(1.0, x[-1, -1]) / FEATURES * np.eye(len(x)), y)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = np.rint(model.raw_scores(_matrix(batch["stats"])) * STEPS).astype(np.int32)
                yield pa.record_batch({"step": pa.array(steps), "label": batch["label"]})

    # At most 2 * STEPS + 1 rows, whatever the number of labels.
    scored = labelled.where(calibration).select("stats", "label").mapInArrow(score, "step int, label double")
    steps = sorted(scored.groupBy("step").agg(F.avg("label"), F.count("label")).collect())
    if steps:
        at, labels, counts = map(np.array, zip(*steps))
        model.raw, model.calibrated = isotonic(at / STEPS, labels, counts)
    else:
        model.raw, model.calibrated = np.zeros(1), np.full(1, 0.5)
    return model


def scored(rows: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of rows with ``stats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(_matrix(batch["stats"])) if batch.num_rows else []
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(found, pa.float64())})

    return rows.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out of the learning.

    Of the other three quarters' labels, two thirds fit the model and one third
    calibrates it. Conflicting or repeated labels of a document count once, as
    their mean.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    rows = stored(with_statistics(read_documents(spark, tables_dir)), "text-statistics")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IS NOT NULL")
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    labelled = stored(rows.join(labels, "doc_id").withColumn("fold", fold).where("fold <> 2"), "labelled")
    model = fit(labelled, F.col("fold") == 3)
    return scored(rows, model).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
