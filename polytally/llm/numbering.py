"""Running totals over a whole table without one task that sees every row.

Rows are dealt to a fixed number of buckets by a hash of their key; the bucket
totals (a few thousand rows at any table size) give each bucket its offset,
and a window inside the bucket does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def with_start(rows: DataFrame, keys: list[str], size: str, name: str = "start") -> DataFrame:
    """``rows`` with the sum of ``size`` over all rows before each one.

    ``keys`` must tell all rows apart; the order is by a hash of the keys, then
    by the keys, so it depends on neither files nor partitions. ``rows`` is
    read twice and should be a stored table.
    """
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("__bucket")
        .agg(F.sum(size).alias("__total"))
        .select("__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy("__bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("__inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "__bucket")
        .withColumn(name, F.col("__offset") + F.col("__inside"))
        .drop("__bucket", "__inside", "__offset")
    )
