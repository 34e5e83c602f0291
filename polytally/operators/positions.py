"""Line positions of a table read from text, computed without a single-task window.

``monotonically_increasing_id`` numbers rows consecutively inside each
partition; the per-partition row counts (one row per partition, a proven
bound) give each partition's offset. Rows keep their input order, which for a
file read by Spark's text source is the order of the lines in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the table's order."""
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long")
    return joined.withColumn(out, pos).drop("_part", "_row", "_first", "_offset")
