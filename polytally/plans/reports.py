"""The register's four reports, and the jobs that run them from a register folder.

* names per origin: ``(origin, n)``, one count per origin element;
* names per number of origins: ``(n_origins, n)``, one count per line;
* names per gender: ``(gender, n)`` over single-gender lines;
* percentage per gender: ``(gender, pct)``, the share of single-gender lines
  computed in 32-bit floating point and truncated, as the register has always
  published it (the two shares often add up to 99).

Each ``*_of(lines)`` function maps a DataFrame of lines to the report; each job
function takes ``(spark, tables_dir)`` and reads the visible register lines.
Spark plans every report as scan -> filter -> (explode) -> partial aggregate ->
exchange -> final aggregate -> sort of the aggregated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.plans import lines as L
from polytally.plans import sql as S
from polytally.sources.register import register_lines

BAD = V.BAD


def origin_counts_of(lines: DataFrame) -> DataFrame:
    """``origin string, n bigint``: origin mentions; a line with three origins adds to three keys.

    Fails on a line with fewer than three fields."""
    counts = A.count_by(L.origin_mentions_flagged(lines), BAD, "origin")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "origin")


def origin_histogram_of(lines: DataFrame) -> DataFrame:
    """``n_origins int, n bigint``: lines per number of origins; empty buckets are absent.

    Fails on a short line or an origins field made only of commas."""
    counts = A.count_by(L.origin_count_per_line_flagged(lines), BAD, "n_origins")
    checked = V.fail_if_flagged(counts, L.SHORT_OR_NO_FIRST_ORIGIN)
    return A.sort_by_key(checked, "n_origins")


def _gender_counts_checked(lines: DataFrame) -> DataFrame:
    return L.count_labelled(L.gender_labels_flagged(lines), "gender")


def gender_counts_of(lines: DataFrame) -> DataFrame:
    """``gender string, n bigint``: single-gender lines labelled male or female.

    Fails on a line with fewer than two fields."""
    return A.sort_by_key(_gender_counts_checked(lines), "gender")


def gender_percentage_of(lines: DataFrame, float32: bool = True) -> DataFrame:
    """``gender string, pct int``: each label's truncated share of single-gender lines.

    The total is the sum of the label counts inside the same plan; with no
    single-gender line there is no row and no division."""
    shares = A.percent_of_total(_gender_counts_checked(lines), float32=float32)
    return A.sort_by_key(shares.select("gender", "pct"), "gender")


def gender_percentage_exact_of(lines: DataFrame) -> DataFrame:
    """``gender string, n bigint, pct int`` with exact integer percentages."""
    return A.sort_by_key(A.percent_of_total(_gender_counts_checked(lines), float32=False), "gender")


def origin_percentage_of(lines: DataFrame) -> DataFrame:
    """``origin string, n bigint, pct int``: exact truncated share of all origin mentions."""
    counts = A.count_by(L.origin_mentions_flagged(lines), BAD, "origin")
    checked = V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS)
    return A.sort_by_key(A.percent_of_total(checked, float32=False), "origin")


def count_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin mentions over all visible register lines."""
    return origin_counts_of(register_lines(spark, tables_dir, ()))


def origin_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible register lines per number of origins."""
    return origin_histogram_of(register_lines(spark, tables_dir, ()))


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-gender visible register lines per label."""
    return gender_counts_of(register_lines(spark, tables_dir, ()))


def gender_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender label's float32-truncated share of single-gender lines."""
    return gender_percentage_of(register_lines(spark, tables_dir, ()))


def gender_percentage_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender label's exact truncated share of single-gender lines."""
    return gender_percentage_exact_of(register_lines(spark, tables_dir, ()))


def origin_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin key's exact truncated share of all origin mentions."""
    return origin_percentage_of(register_lines(spark, tables_dir, ()))


def name_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals the four reports agree with: lines, mentions,
    no_origin_lines and single_gender_lines, from one pass over the lines."""
    prof = L.line_profile_flagged(register_lines(spark, tables_dir, ()))
    totals = prof.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("n_elements"), F.lit(0)).cast("long").alias("mentions"),
        F.count(F.when(F.col("n_origins") == 0, F.lit(1))).alias("no_origin_lines"),
        F.count("gender").alias("single_gender_lines"),
        F.coalesce(F.max(BAD), F.lit(False)).alias(BAD),
    )
    return V.fail_if_flagged(totals, L.SHORT_OR_NO_FIRST_ORIGIN)


# ------------------------------------------------------------ reference SQL

ORIGIN_ELEMENTS_SQL = (
    "WITH " + S.VISIBLE_LINES_CTE + ", el AS (SELECT line_id, unnest("
    + S.split_list("f[3]") + ") AS e FROM fields)"
)

COUNT_BY_ORIGIN_SQL = ORIGIN_ELEMENTS_SQL + f"""
SELECT {S.clean_key('e')} AS origin, count(*)::BIGINT AS n FROM el GROUP BY 1 ORDER BY 1
"""

ORIGIN_PERCENTAGE_SQL = ORIGIN_ELEMENTS_SQL + f"""
, c AS (SELECT {S.clean_key('e')} AS origin, count(*)::BIGINT AS n FROM el GROUP BY 1)
SELECT origin, n, (n * 100 // (SELECT sum(n) FROM c))::INT AS pct FROM c ORDER BY 1
"""

ORIGIN_COUNT_HISTOGRAM_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, o AS (SELECT {S.split_list('f[3]')} AS a FROM fields)
SELECT (CASE WHEN a[1] = '' THEN 0 ELSE len(a) END)::INT AS n_origins, count(*)::BIGINT AS n
FROM o GROUP BY 1 ORDER BY 1
"""

_GENDER_COUNTS = "WITH " + S.VISIBLE_LINES_CTE + f"""
, g AS (SELECT {S.gender_label(S.split_list('f[2]'))} AS gender FROM fields),
c AS (SELECT gender, count(*)::BIGINT AS n FROM g WHERE gender IS NOT NULL GROUP BY 1)
"""

GENDER_COUNTS_SQL = _GENDER_COUNTS + "SELECT gender, n FROM c ORDER BY 1"

GENDER_PERCENTAGE_SQL = _GENDER_COUNTS + """
SELECT gender, trunc(n::FLOAT * 100::FLOAT / (SELECT sum(n) FROM c)::FLOAT)::INT AS pct
FROM c ORDER BY 1
"""

GENDER_PERCENTAGE_EXACT_SQL = _GENDER_COUNTS + """
SELECT gender, n, (n * 100 // (SELECT sum(n) FROM c))::INT AS pct FROM c ORDER BY 1
"""

NAME_LINE_TOTALS_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, p AS (SELECT {S.split_list('f[3]')} AS o, {S.gender_label(S.split_list('f[2]'))} AS gender
        FROM fields)
SELECT count(*)::BIGINT AS lines, coalesce(sum(len(o)), 0)::BIGINT AS mentions,
       count(*) FILTER (WHERE o[1] = '')::BIGINT AS no_origin_lines,
       count(gender)::BIGINT AS single_gender_lines
FROM p
"""
