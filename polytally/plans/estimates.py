"""Estimates that trade a bounded error for less memory or less shuffled data.

* ``approx_distinct_names_per_origin``: HyperLogLog++ per origin key
  (``approx_count_distinct``), a fixed-size sketch merged map-side, instead of
  shuffling every distinct ``(origin, name)`` pair;
* ``approx_top_origins``: frequent-items sketches (``approx_top_k``) in one bounded-memory pass;
* ``sampled_gender_percentage``: gender shares from a Bernoulli sample of the
  single-gender lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.functions.arith import pct_exact
from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.plans import lines as L
from polytally.sources.register import register_lines

BAD = V.BAD

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so the
# allowed 5% error is five standard deviations away.
DISTINCT_RSD = 0.01

# Counters per sketch: an estimate exceeds the exact count by at most 3.5 / m of
# all mentions, m being the power of two from TRACKED_KEYS / 0.75 on (0.02% here).
TRACKED_KEYS = 10_000

# Keys whose share is at least REPORT_SHARE (1%) must be reported, keys below
# IGNORE_SHARE (0.5%) must not; reporting at the midpoint leaves a margin on
# both sides larger than the estimate's worst-case error.
REPORT_SHARE = 0.01
IGNORE_SHARE = 0.005


def approx_distinct_names_per_origin(
    spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """``origin, names_est``: estimated distinct first names among lines giving each key."""
    mentions = L.origin_mentions_flagged(register_lines(spark, tables_dir, ()), name=True)
    est = mentions.groupBy(BAD, "origin").agg(
        F.approx_count_distinct("name", rsd).cast("long").alias("names_est")
    )
    return A.sort_by_key(V.fail_if_flagged(est, L.SHORT_FOR_ORIGINS), "origin")


def approx_top_origins(spark: SparkSession, tables_dir: str, tracked: int = TRACKED_KEYS) -> DataFrame:
    """``origin, n_est``: origin keys holding about 1% or more of all mentions.

    Every key with at least 1% is reported and none below 0.5%; ``n_est`` is never
    below the exact count (see ``TRACKED_KEYS`` for how far it may lie above).
    """
    threshold = (REPORT_SHARE + IGNORE_SHARE) / 2
    mentions = L.origin_mentions_flagged(register_lines(spark, tables_dir, ()))
    # No more than 1 / threshold keys can reach the threshold; sketch errors add a few.
    most = F.call_function("approx_top_k", F.col("origin"), F.lit(int(2 / threshold)), F.lit(tracked))
    summary = mentions.agg(most.alias("top"), F.count(F.lit(1)).alias("total"), F.coalesce(F.max(BAD), F.lit(False)).alias(BAD))
    top = V.fail_if_flagged(summary, L.SHORT_FOR_ORIGINS).select("total", F.inline("top").alias("origin", "n_est"))
    heavy = top.where(F.col("origin").isNotNull() & (F.col("n_est") >= F.col("total") * threshold))
    return A.sort_by_key(heavy.select("origin", "n_est"), "origin")


def sampled_gender_percentage(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.01,
    min_expected: int = 5000,
    seed: int = 17,
) -> DataFrame:
    """``gender, pct_est``: each label's truncated share of a Bernoulli sample.

    Each single-gender line enters the sample with probability ``fraction``.
    When ``fraction`` times the number of such lines is below ``min_expected``
    every line is used instead. One pass computes both the full and the sampled
    counts per label, so deciding needs no second scan.
    """
    labelled = L.gender_labels_flagged(register_lines(spark, tables_dir, ()))
    drawn = labelled.withColumn("_in_sample", F.rand(seed) < F.lit(fraction))
    counts = drawn.groupBy(BAD, "gender").agg(
        F.count("gender").alias("n_all"),
        F.count(F.when(F.col("_in_sample"), F.col("gender"))).alias("n_sample"),
    )
    checked = V.fail_if_flagged(counts.where(F.col(BAD) | (F.col("n_all") > 0)), L.SHORT_FOR_GENDERS)
    # A window over the few labels: their totals come with the counts, in the same pass.
    both = Window.partitionBy()
    few = F.sum("n_all").over(both) * F.lit(fraction) < F.lit(min_expected)
    used = checked.withColumn("n", F.when(few, F.col("n_all")).otherwise(F.col("n_sample")))
    shares = used.withColumn("total", F.sum("n").over(both)).where(F.col("n") > 0)
    return A.sort_by_key(shares.select("gender", pct_exact(F.col("n"), F.col("total")).alias("pct_est")), "gender")
