"""Counting, totals, shares and ordering.

Counts are ``bigint``. Every grouping here is a two-phase hash aggregate:
rows are pre-counted inside each task before the shuffle, so a hot key (one
value holding a large share of all rows) costs one partial row per task, not
one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polytally.functions.arith import pct_exact, pct_float32


def count_by(df: DataFrame, *keys: str, out: str = "n") -> DataFrame:
    """Rows per key (string or integer keys, one or several), as ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def total_count(df: DataFrame, out: str = "total") -> DataFrame:
    """A one-row table: the number of rows, as ``out``."""
    return df.agg(F.count(F.lit(1)).alias(out))


def total_of(counts: DataFrame, n: str = "n") -> Column:
    """The sum of ``n`` over ``counts`` as a scalar column (a scalar subquery).

    Spark runs the one-row aggregate once and hands its value to every row,
    so no window moves all keys to one partition and no join is needed.
    """
    return counts.agg(F.sum(n).cast("long")).scalar()


def percent_of_total(
    counts: DataFrame, n: str = "n", float32: bool = False, out: str = "pct"
) -> DataFrame:
    """Add each key's share of the sum of ``n`` as a truncated whole percentage.

    Exact integer division by default; ``float32=True`` gives the 32-bit
    floating-point form (see :mod:`polytally.functions.arith`). Empty input
    gives no row and no division.
    """
    total = total_of(counts, n)
    pct = pct_float32(F.col(n), total) if float32 else pct_exact(F.col(n), total)
    return counts.withColumn(out, pct)


def percent_within(
    counts: DataFrame, group: str | list[str], n: str = "n", out: str = "pct"
) -> DataFrame:
    """Exact truncated share of ``n`` within each ``group`` (group totals are joined back)."""
    keys = [group] if isinstance(group, str) else list(group)
    totals = counts.groupBy(*keys).agg(F.sum(n).alias("_group_total"))
    return (
        counts.join(totals, keys)
        .withColumn(out, pct_exact(F.col(n), F.col("_group_total")))
        .drop("_group_total")
    )


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Order by ascending keys: strings by UTF-8 bytes, numbers by value."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their 1-based ``rank``.

    Spark plans this as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, so no task ever holds more than ``k`` candidates
    per input partition.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
