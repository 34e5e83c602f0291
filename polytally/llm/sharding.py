"""A reproducible shuffle of a corpus into shards of equal row counts.

Every row gets a global row number; a Feistel permutation of 0 to N-1 turns it
into its position in the shuffled corpus, and position modulo and divided by
the number of shards are its shard and slot. Whoever knows the row number, N
and the seed can compute where a row went, and the other way round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.numbering import with_start
from polytally.llm.tables import read_documents, stored

ROUNDS = 6
MOST_WALKS = 16


def _feistel(position: Column, a: int, b: int, seed: int) -> Column:
    """A permutation of 0 to a*b-1: the halves ``position % a`` and
    ``position div a`` take turns at being shifted by a hash of the other."""
    whole = position.cast("long")
    start = F.struct((whole % a).alias("l"), ((whole - whole % a) / a).cast("long").alias("r"))

    def turn(halves: Column, i: Column) -> Column:
        left, right = halves["l"], halves["r"]
        return F.when(
            i % 2 == 0,
            F.struct(((left + F.pmod(F.xxhash64(i + seed, right), F.lit(a))) % a).alias("l"), right.alias("r")),
        ).otherwise(
            F.struct(left.alias("l"), ((right + F.pmod(F.xxhash64(i + seed, left), F.lit(b))) % b).alias("r"))
        )

    rounds = F.sequence(F.lit(0).cast("long"), F.lit(ROUNDS - 1).cast("long"))
    return F.aggregate(rounds, start, turn, lambda halves: halves["l"] + halves["r"] * a)


def permuted(position: Column, n: int, seed: int = 0) -> Column:
    """The place of ``position`` in a pseudo-random permutation of 0 to n-1.

    The permutation works on an a*b grid with a near the square root of n. A
    place beyond n-1 is permuted again until it falls inside (cycle walking).
    Fewer than a places lie outside, so longer walks than ``MOST_WALKS`` are
    not met in practice; one would fail the job rather than misplace the row.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))
    walks = F.sequence(F.lit(1), F.lit(MOST_WALKS))
    return F.aggregate(
        walks,
        _feistel(position, a, b, seed),
        lambda at, _: F.when(at < n, at).otherwise(_feistel(at, a, b, seed)),
        lambda at: F.when(at < n, at).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long")),
    )


def shuffled(rows: DataFrame, keys: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """One row per input row: ``keys``, ``row_number``, ``position``, ``shard``, ``slot``.

    Row numbers follow a hash of the keys, not files or partitions, so another
    run gives the same result. Rows with equal keys (nulls included) are
    interchangeable and take neighbouring row numbers; they are counted before
    the shuffle, so even a very common key costs one row per task. An empty
    input gives an empty result.
    """
    counted = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies")), "row-keys")
    n = counted.agg(F.coalesce(F.sum("__copies"), F.lit(0))).first()[0]
    last = F.col("__start") + F.col("__copies") - 1
    numbered = with_start(counted, keys, "__copies", "__start").select(
        *keys, F.explode(F.sequence("__start", last)).alias("row_number")
    )
    return (
        numbered.withColumn("position", permuted(F.col("row_number"), n, seed))
        .withColumn("shard", (F.col("position") % n_shards).cast("int"))
        .withColumn("slot", F.floor(F.col("position") / n_shards).cast("long"))
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most.

    A null text counts as an empty one. ``size`` is the text's UTF-8 length
    plus one; ``text_crc32`` lets a reader check the text found in a slot.
    """
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return shuffled(rows, ["doc_id", "size", "text_crc32"], n_shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
