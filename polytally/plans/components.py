"""Families of origins: connected components of the "listed together" graph.

Nodes are the origin keys (``?`` excluded); two keys are linked when some
visible line lists both. A line of k keys gives k-1 edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.operators.components import connected_components
from polytally.plans import lines as L
from polytally.sources.register import register_lines

BAD = V.BAD


def origin_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: distinct origin keys other than ``?`` and distinct linked pairs."""
    recs = L.origin_records(lines)
    keys = F.array_sort(F.array_distinct(F.filter(L.origin_keys("origins"), lambda k: k != "?")))
    per_line = recs.select(BAD, keys.alias("keys"))
    checked = V.keep_where(per_line, F.col(BAD) | (F.size("keys") > 0))
    flagged_nodes = checked.select(
        BAD, F.explode(F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(F.col("keys"))).alias("node")
    )
    nodes = V.fail_if_flagged(flagged_nodes.distinct(), L.SHORT_FOR_ORIGINS)
    # Linking each key to the next one connects a line's keys without all pairs.
    following = F.slice("keys", 2, F.greatest(F.size("keys") - 1, F.lit(0)))
    neighbours = F.zip_with(F.slice("keys", 1, F.size(following)), following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pairs = V.keep_where(per_line, ~F.col(BAD)).select(F.explode(neighbours).alias("p"))
    edges = pairs.select(F.col("p.a").alias("a"), F.col("p.b").alias("b")).distinct()
    return nodes, edges


def origin_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, component``: each origin key with the smallest key of its family."""
    nodes, edges = origin_graph(register_lines(spark, tables_dir, ()))
    comps = connected_components(nodes, edges)
    return A.sort_by_key(comps.select(F.col("node").alias("origin"), "component"), "origin")
