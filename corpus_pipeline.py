"""From raw documents to packed training sequences.

Each stage takes a ``documents`` table and returns what is left of it, with the
same columns; the last one returns the pieces of the packed sequences. Line dedup
adds ``__row_number`` and ``__shared_lines`` for the next stage, which drops them.
Between stages the table is written to shared storage and read again.

A table may have more columns than ``COLUMNS``, with any names but these two: they
stay with their document, unchanged, until packing, whose pieces have none of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.line_dedup import drop_common_lines
from polytally.llm.mixing import mix, n_words
from polytally.llm.near_duplicates import near_duplicates
from polytally.llm.packing import pack
from polytally.llm.quality_rules import measured, with_verdict
from polytally.llm.tables import read_documents, stored, tidied
from polytally.llm.vocabularies import vocabulary

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OWN = "__own"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def own_columns_aside(stage: Stage) -> Stage:
    """The stage, with all columns it does not know in one struct, where no name of its own meets theirs."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = [c for c in docs.columns if c not in COLUMNS and not c.startswith("__")]
        if not own:
            return stage(spark, docs, sf_dir)
        known = [c for c in docs.columns if c not in own]
        done = stage(spark, docs.select(*known, F.struct(*[F.col(f"`{c}`") for c in own]).alias(OWN)), sf_dir)
        back = [F.col(OWN).getField(c).alias(c) if c in own else F.col(c) for c in docs.columns if c in own or c in done.columns]
        return done.select(*back, *[c for c in done.columns if c not in known and c != OWN])

    return run


@tidied
@own_columns_aside
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without words go."""
    measures = stored(measured(docs, vocabulary(None, "piece_bpe_32k.model")), "measured-documents")
    return with_verdict(measures).where("kept").select(docs.columns)


def with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@tidied
@own_columns_aside
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that at least five of them share, but for
    one copy of each line, which ``__shared_lines`` names. ``__row_number`` tells
    rows apart, ids or not."""
    cleaned = with_size(drop_common_lines(docs, name_kept=True)).withColumnRenamed("shared_lines", "__shared_lines")
    return cleaned.select(*docs.columns, "__shared_lines", F.monotonically_increasing_id().alias("__row_number"))


@tidied
@own_columns_aside
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of every near-duplicate group. One without
    an id stands for a group only if none has one.

    Line dedup leaves a shared line in the largest id too, so most stay in place.
    A shared line held only by a copy that goes moves to the end of the document
    that stands for its group.
    """
    if "__row_number" not in docs.columns:
        docs = stored(docs.withColumn("__row_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(docs.select(F.col("__row_number").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("__row_number"), F.col("component_id").alias("group"))
    groups = stored(groups.join(docs.select("__row_number", "doc_id"), "__row_number").withColumnRenamed("doc_id", "id"), "document-groups")
    largest = F.max_by("__row_number", F.struct("id", "__row_number"))
    chosen = stored(groups.groupBy("group").agg(largest.alias("chosen")), "chosen-documents")
    kept = docs.join(chosen, docs["__row_number"] == chosen["chosen"], "left_semi")
    if "__shared_lines" in docs.columns:
        held = docs.select("__row_number", F.explode(F.col("__shared_lines").cast("array<string>")).alias("line"))
        moved = held.join(groups, "__row_number").join(chosen, "group").where("__row_number <> chosen")
        moved = moved.groupBy(F.col("chosen").alias("__row_number")).agg(F.sort_array(F.collect_set("line")).alias("moved"))
        new = F.array_except("moved", F.col("__shared_lines").cast("array<string>"))
        kept = with_size(kept.join(moved, "__row_number", "left").withColumn("text", F.concat_ws("\n", "text", new)))
    return kept.drop("__row_number", "__shared_lines", "moved")


@tidied
@own_columns_aside
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them. Rows that share an id are taken
    equally often, as often as the most taken of them."""
    sizes = docs.select(F.col("doc_id").alias("key"), "source", n_words().alias("size"))
    taken = mix(sizes, weights=[5, 2, 1]).groupBy("key").agg(F.max("times").alias("__times")).where("__times > 0")
    mixed = docs.join(taken, docs["doc_id"].eqNullSafe(taken["key"])).drop("key")
    return mixed.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times").cast("int")))).select(docs.columns)


@tidied
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4096 tokens."""
    return pack(docs, vocabulary(None, "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
