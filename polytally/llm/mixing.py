"""Mixing sources to target weights by exact word budgets.

Documents are counted by exact length per source. A source first gives every
document as often as its budget allows; what is left of the budget is filled by
a subset of its documents, found on the length counts alone: an even share of
every length, then a bounded-knapsack search over what remains, which almost
always meets the budget to the word. Seeded hashes choose the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.llm.tables import read_documents, stored

KNAPSACK_WORDS = 1 << 14
SUB_BUCKETS = 64


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with a ``target`` each.

    Sources in code-point order (null last) take ``weights`` in turn. The
    targets share ``share`` times all words by weight; none exceeds ``most``
    times its source, the excess going to the others by weight. In order of
    capacity per weight the capped sources come first, so one running sum finds
    them. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    ranked = sizes.withColumn("__w", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("__cap", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy(F.lit(0))
    by_room = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = ranked.withColumn("__all", F.sum("source_size").over(everything) * F.lit(float(share)))
    level = (F.col("__all") - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))) / F.sum("__w").over(onward)
    ranked = ranked.withColumn("__level", level)
    # The first source that the shared level does not fill sets it for all that follow.
    free = F.col("__cap") > F.col("__level") * F.col("__w")
    first_free = F.max(F.when(free, F.struct((-F.col("__cap") / F.col("__w")).alias("__room"), "__level")))
    ranked = ranked.withColumn("__shared", first_free.over(everything)["__level"])
    target = F.least(F.col("__cap"), F.coalesce(F.col("__shared") * F.col("__w"), F.col("__cap")))
    return ranked.select(*sizes.columns, target.alias("target"))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    near to ``budget`` as the search finds, usually exactly.

    In a seeded order of the lengths, an even share of all documents is taken
    first, up to a rest of at most ``KNAPSACK_WORDS`` where the lengths allow.
    A bit set of reachable sums, one step per group of equal documents, then
    finds the largest sum that still fits.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return counts.copy()
    random = np.random.default_rng(seed)
    order = random.permutation(len(lengths))
    share = max(0, budget - KNAPSACK_WORDS // 2) / total
    edges = np.floor(np.cumsum(counts[order]) * share + random.random()).astype(np.int64)
    taken[order] = np.minimum(np.diff(edges, prepend=0), counts[order])
    rest = budget - int((lengths * taken).sum())
    for i in order:
        if rest >= 0:
            break
        if lengths[i] > 0:
            back = min(int(taken[i]), -(rest // int(lengths[i])))
            taken[i] -= back
            rest += back * int(lengths[i])
    for i in order:
        if rest <= KNAPSACK_WORDS:
            break
        if lengths[i] > 0:
            enough = -(-(rest - KNAPSACK_WORDS) // int(lengths[i]))
            more = min(int(counts[i] - taken[i]), enough, rest // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
    reach, steps, within = 1, [], (1 << (rest + 1)) - 1
    for i in order:
        length, left, unit = int(lengths[i]), int(counts[i] - taken[i]), 1
        while length > 0 and left > 0 and not reach >> rest & 1:
            unit = min(unit, left)
            if unit * length > rest:
                break
            steps.append((i, unit, reach))
            reach |= reach << unit * length & within
            left -= unit
            unit *= 2
    at = reach.bit_length() - 1
    for i, unit, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += unit
            at -= unit * int(lengths[i])
    return taken


def _fill(table: pa.Table, seed: int) -> pa.Table:
    """One source's length counts, with the full rounds it gives and the number
    of documents of each length to take once more."""
    table = table.sort_by("size")
    lengths, counts = table["size"].to_numpy(), table["n"].to_numpy()
    target, size = table["target"][0].as_py(), table["source_size"][0].as_py()
    whole = int(target // size) if size else 0
    more = fill_budget(lengths, counts, round(target) - whole * size, seed)
    whole = np.full(len(lengths), whole)
    return table.append_column("whole", pa.array(whole)).append_column("more", pa.array(more))


def mix(documents: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``key`` (which tells documents apart), ``source`` and
    ``size`` in words. Returns one row per document with these,
    ``source_size``, ``target`` and ``times``. Null sources form one source,
    last in order. Equal rows are counted before any window and take their
    turns one by one. A source without words has target 0, and its documents
    are taken 0 times.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    part = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(SUB_BUCKETS)).cast("int")
    rows = documents.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored(rows.withColumn("name", name).withColumn("part", part), "mix-rows")
    parts = stored(rows.groupBy("name", "source", "size", "part").agg(F.sum("copies").alias("n")), "mix-lengths")

    lengths = parts.groupBy("name", "source", "size").agg(F.sum("n").alias("n"))
    sizes = parts.groupBy("name", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    schema = "name string, size long, n long, source_size long, target double, whole long, more long"
    plan = (
        lengths.join(targets.drop("source"), "name")
        .select("name", "size", "n", "source_size", "target")
        .groupBy("name")
        .applyInArrow(lambda table: _fill(table, seed), schema)
    )
    # Documents of one source and length take turns by a seeded hash; the
    # sub-buckets keep a very common length from meeting in one task.
    by_part = Window.partitionBy("name", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0)))
    plan = stored(before.select("name", "size", "part", "before").join(plan.drop("n"), ["name", "size"]), "mix-plan")
    by_hash = Window.partitionBy("name", "size", "part").orderBy(F.xxhash64(F.lit(seed), "key"), "key")
    inside = F.coalesce(F.sum("copies").over(by_hash.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turn = F.col("before") + F.col("inside") + F.col("copy")
    return (
        rows.withColumn("inside", inside)
        .join(plan, ["name", "size", "part"])
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select(
            "key", "source", "size", "source_size", "target",
            (F.col("whole") + F.when(turn < F.col("more"), 1).otherwise(0)).alias("times"),
        )
    )


def n_words(text: str = "text") -> Column:
    """Number of words: runs of characters other than space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1
    in turn, shares out 150 % of all words and doubles no source."""
    documents = read_documents(spark, tables_dir).select(F.col("doc_id").alias("key"), "source", n_words().alias("size"))
    return mix(documents, weights=[5, 2, 1]).select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("times") * F.col("size")).alias("taken"),
        "source",
    )
