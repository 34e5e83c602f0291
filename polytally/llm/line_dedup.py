"""Removing lines that many documents share, against an index of known lines.

The index is a set of runs: tables of line hashes, sorted and bucketed by hash,
each hash in one run only, with the document that keeps the line. A new batch
of documents is anti-joined with every run; lines that no run knows form a new
run, all others are repeats. When a level holds ``FAN_IN`` runs they are merged
into one run of the next level, so a batch meets few runs however many came
before. Runs and batch are bucketed alike: the joins shuffle only the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polytally.llm.memory import release
from polytally.llm.tables import few_rows, read_documents, shuffle_partitions, stored, tidied

FAN_IN = 3
BATCHES = 4
LEVELS = "version long, level int, place int, name string, buckets int"


def line_key(line: bytes, least: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and A-Z case, or
    None if fewer than ``least`` characters are left."""
    key = line.strip()
    if len(key) < least or (len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least):
        return None
    return xxhash.xxh3_128_digest(key.lower())


class LineRuns:
    """A levelled index of line hashes: ``key`` and the ``keeper`` document.

    An index with a ``folder`` on shared storage lasts: another job that opens the
    folder later goes on with its runs. It has one writer at a time. The files of
    runs that were merged stay there. Without a folder the runs are tables of the
    session's warehouse, and ``close`` removes them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = []
        self.version = 0
        self.known: list[str] = []
        if folder:
            self._open()

    def _open(self) -> None:
        """Makes the stored runs known to this session, with the buckets they were written in."""
        try:
            rows = self.spark.read.schema(LEVELS).parquet(f"{self.folder}/levels")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.version = rows.agg(F.max("version")).first()[0]
        for run in rows.where(F.col("version") == self.version).orderBy("level", "place").collect():
            self.levels += [[] for _ in range(run.level + 1 - len(self.levels))]
            self.levels[run.level].append(run.name)
            self.buckets = run.buckets
            self.known.append(run.name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run.name} (key BINARY, keeper BIGINT) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {run.buckets} BUCKETS LOCATION '{self.folder}/{run.name}'"
            )

    def _save_levels(self) -> None:
        if self.folder:
            self.version += 1
            rows = [(self.version, level, place, name, self.buckets) for level, names in enumerate(self.levels) for place, name in enumerate(names)]
            self.spark.createDataFrame(rows, LEVELS).coalesce(1).write.mode("append").parquet(f"{self.folder}/levels")

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
        if self.folder:
            writer = writer.option("path", f"{self.folder}/{name}")
        self.known.append(name)
        writer.saveAsTable(name)
        return name

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds the batch's unknown lines (``key``, ``doc_id``, distinct) and
        returns its repeats. Of documents in one batch the largest id keeps a line."""
        fresh = lines.groupBy("key").agg(F.max("doc_id").alias("keeper"))
        for run in self.tables():
            fresh = fresh.join(run, "key", "left_anti")
        name = self._write(fresh)
        keepers = self.spark.table(name).withColumnRenamed("keeper", "doc_id")
        repeats = stored(lines.join(keepers, ["key", "doc_id"], "left_anti"), "repeated-lines")
        self._place(name, 0)
        self._save_levels()
        return repeats

    def _place(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) < FAN_IN:
            return
        runs, self.levels[level] = self.levels[level], []
        merged = self.spark.table(runs[0])
        for run in runs[1:]:
            merged = merged.unionByName(self.spark.table(run))
        self._place(self._write(merged), level + 1)
        self._drop(runs)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.known.remove(name)

    def close(self) -> None:
        """Removes the tables from the session; those of a lasting index stay in its folder."""
        self._drop(list(self.known))
        self.levels = []


def drop_common_lines(
    documents: DataFrame, least_length: int = 40, least_documents: int = 5, batches: int = BATCHES, name_kept: bool = False
) -> DataFrame:
    """``documents`` with ``text`` cleared of lines that many documents hold, plus
    ``n_lines`` (before) and ``n_dropped``.

    Lines of at least ``least_length`` characters found in ``least_documents``
    documents stay only in the largest ``doc_id`` that holds them, there as
    often as they stand. Batches go through the index from the largest ids
    down, so the first document to bring a line is its keeper. A null text
    becomes an empty one (one empty line). Documents without an id keep all
    their lines and count for none; rows that share an id count as one document.
    New columns replace own columns of these names; all others stay as they are.
    With ``name_kept``, ``shared_lines`` lists the common lines that stay in a
    document, as bytes, for steps that drop documents later.
    """

    def keys(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in few_rows(tables):
            found, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                own = {line_key(line, least_length) for line in (text or b"").split(b"\n")} - {None}
                found.extend(own)
                ids.extend([doc_id] * len(own))
            yield pa.record_batch({"key": pa.array(found, pa.binary()), "doc_id": pa.array(ids, pa.int64())})

    def clean(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(tables):
            texts, n_lines, n_dropped, shared = [], [], [], []
            if name_kept:
                for text, keys in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["__kept"].to_pylist()):
                    own = {line_key(line, least_length): line for line in text.split(b"\n")} if keys else {}
                    shared.append([own[key] for key in keys or [] if key in own])
            for text, gone in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["__gone"].to_pylist()):
                text = text or b""
                n_lines.append(text.count(b"\n") + 1)
                if gone:
                    gone = set(gone)
                    kept = [line for line in text.split(b"\n") if line_key(line, least_length) not in gone]
                    n_dropped.append(n_lines[-1] - len(kept))
                    text = b"\n".join(kept)
                else:
                    n_dropped.append(0)
                texts.append(text)
            new = {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
                "shared_lines": pa.array(shared, pa.list_(pa.binary())),
            }
            yield pa.record_batch([new[c] if c in new else batch[c] for c in names], names=names)

    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped", "shared_lines")
    named = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(named.mapInArrow(keys, "key binary, doc_id long").distinct(), "line-keys")
    cuts = [F.percentile_approx("doc_id", F.lit(k / batches)) for k in range(1, batches)]
    bounds = sorted({b for b in lines.agg(*cuts).first() if b is not None}, reverse=True)

    index = LineRuns(spark)
    repeats = []
    try:
        for low, high in zip([*bounds, None], [None, *bounds]):
            batch = lines if low is None else lines.where(F.col("doc_id") > low)
            repeats.append(index.add(batch if high is None else batch.where(F.col("doc_id") <= high)))
    finally:
        index.close()
    repeated = repeats[0]
    for more in repeats[1:]:
        repeated = repeated.unionByName(more)
    counts = repeated.groupBy("key").count()
    common = stored(counts.where(F.col("count") >= least_documents - 1).select("key"), "common-lines")
    gone = (
        repeated.join(common, "key", "left_semi")
        .groupBy(F.col("doc_id").alias("__doc_id"))
        .agg(F.collect_list("key").alias("__gone"))
    )
    marked = documents.join(gone, documents["doc_id"] == gone["__doc_id"], "left").drop("__doc_id")
    schema = T.StructType([*documents.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    if name_kept:
        keepers = lines.groupBy("key").agg(F.max("doc_id").alias("__keeper")).join(common, "key", "left_semi")
        kept = keepers.groupBy("__keeper").agg(F.collect_list("key").alias("__kept"))
        marked = marked.join(kept, marked["doc_id"] == kept["__keeper"], "left").drop("__keeper")
        schema.add("shared_lines", T.ArrayType(T.BinaryType()))
    names = schema.names
    return marked.mapInArrow(clean, schema)


@tidied
def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its line counts and a SHA-256 of the text that stays."""
    cleaned = drop_common_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
