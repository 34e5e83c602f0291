"""Joins whose small side is broadcast only after its size has been checked.

A broadcast copies one side to every executor. That is only safe when the side
has a proven bound, so the helpers here measure its bytes first and fall back to
a shuffled join (planned by Spark, with AQE's skew handling) beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Written out as text; in memory a row takes a few times that.
BROADCAST_BYTES = 64 << 20
# Rows of one key that a spread join leaves in one task.
ROWS_PER_PART = 10_000


def written_bytes(df: DataFrame) -> int:
    """The length of all rows of ``df`` written as JSON, names left out."""
    names = [f"c{i}" for i in range(len(df.columns))]
    row = F.to_json(F.struct(*names))
    return df.toDF(*names).agg(F.coalesce(F.sum(F.octet_length(row)), F.lit(0))).first()[0]


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_bytes``, else ``df`` unchanged.

    Reads ``df`` once to measure it; only call it on a narrow, already projected table.
    """
    return F.broadcast(df) if written_bytes(df) <= max_bytes else df


def semi_join_bounded(
    big: DataFrame, small: DataFrame, on: str | list[str], max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Rows of ``big`` with a match in ``small`` (a left semi join), broadcasting
    ``small`` only when it is within ``max_bytes``."""
    keys = [on] if isinstance(on, str) else list(on)
    return big.join(broadcast_if_small(small.select(*keys).distinct(), max_bytes), keys, "left_semi")


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` broadcast when within ``max_bytes``.

    ``small`` must be unique on ``on`` for the result to keep ``big``'s row count.
    """
    return big.join(broadcast_if_small(small, max_bytes), on, how)


def join_spread(left: DataFrame, right: DataFrame, on: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``left.join(right, on)`` for keys that very many rows of both sides may share.

    The left rows of such a key are dealt to parts of about ``rows_per_part``
    rows, and the right rows are copied to each part, so that the key's matches
    are made in many tasks. Other keys have one part. Reads ``left`` twice.
    """
    sizes = left.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_part)
    parts = broadcast_if_small(sizes.select(on, F.ceil(F.col("_n") / rows_per_part).cast("int").alias("_parts")))
    n = F.coalesce("_parts", F.lit(1))
    dealt = left.join(parts, on, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), n).cast("int")).drop("_parts")
    copied = right.join(parts, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
    return dealt.join(copied, [on, "_part"]).drop("_part")
