"""Each line operator applied on its own to the visible register lines.

The register reports are compositions of a dozen small operators
(:mod:`polytally.operators.values` and :mod:`polytally.operators.aggregates`).
These jobs run one step each over the whole register, returning plain
columns, so every step can be inspected, stored or checked by itself:

* ``to_records``: ``line_id, name, genders, origins`` (fields 0-2 as written);
* ``split_values``: ``line_id, pos, value``, the raw origin elements;
* ``explode_values``: ``line_id, origin``, one row per raw element;
* ``normalize_values``: ``line_id, pos, origin``, cleaned keys;
* ``with_value_count``: ``line_id, n_origins``;
* ``keep_single_valued``: ``line_id, genders`` of single-gender lines;
* ``label_by_prefix``: ``line_id, gender`` of single-gender lines;
* ``count_by``: ``origin, n``; ``total_count``: ``total`` single-gender lines;
* ``percent_of_total``: ``gender, n, pct`` (exact); ``sort_by_key``: ``origin, n`` in key order.

Every job fails on a line that lacks a field it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.plans import line_tables as LT
from polytally.plans import lines as L
from polytally.plans import reports as R
from polytally.plans import sql as S
from polytally.sources.register import register_lines

BAD = V.BAD


def _records(spark: SparkSession, tables_dir: str, fields: dict[str, int]) -> DataFrame:
    lines = register_lines(spark, tables_dir, ("line_id",))
    return V.to_records(lines, fields, keep=("line_id",))


def _checked(df: DataFrame, need: int) -> DataFrame:
    message = L.SHORT_FOR_ORIGINS if need >= 3 else L.SHORT_FOR_GENDERS
    return V.fail_if_flagged(df, message)


def to_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir, {"name": 0, "genders": 1, "origins": 2})
    return _checked(recs, 3)


def _split_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir, {"origins": 2})
    return recs.transform(V.split_values, "origins").withColumn(
        "origins", F.when(~F.col(BAD), F.col("origins")).otherwise(F.array(F.lit(None).cast("string")))
    )


def split_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _split_origins(spark, tables_dir).transform(V.explode_values, "origins", "value", pos="pos")
    checked = _checked(parts.select("line_id", F.col("pos").cast("int").alias("pos"), "value", BAD), 3)
    return checked


def explode_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _split_origins(spark, tables_dir).transform(V.explode_values, "origins", "origin")
    checked = _checked(parts.select("line_id", "origin", BAD), 3)
    return checked


def normalize_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _split_origins(spark, tables_dir).transform(V.explode_values, "origins", "origin", pos="pos")
    cleaned = parts.transform(V.normalize_values, "origin")
    checked = _checked(cleaned.select("line_id", F.col("pos").cast("int").alias("pos"), "origin", BAD), 3)
    return checked


def with_value_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _records(spark, tables_dir, {"origins": 2}).transform(V.split_values, "origins")
    counted = split.transform(V.with_value_count, "origins", "n_origins")
    flagged = counted.select("line_id", "n_origins", (F.col(BAD) | F.col("n_origins").isNull()).alias(BAD))
    return V.fail_if_flagged(flagged, L.SHORT_OR_NO_FIRST_ORIGIN)


def _single_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir, {"genders": 1})
    split = recs.transform(V.split_values, "genders", out="_list")
    return split.transform(V.keep_single_valued, "_list")


def keep_single_valued_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _single_gender(spark, tables_dir).select("line_id", "genders", BAD)
    return _checked(kept, 2)


def label_by_prefix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    single = _single_gender(spark, tables_dir)
    labelled = single.transform(V.label_by_prefix, F.get("_list", 0), "gender", "m", "male", "female")
    return _checked(labelled.select("line_id", "gender", BAD), 2)


def count_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentions = L.origin_mentions_flagged(register_lines(spark, tables_dir, ()))
    counts = A.count_by(mentions, BAD, "origin")
    return A.sort_by_key(_checked(counts, 3), "origin")


def total_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checked(_single_gender(spark, tables_dir), 2).transform(A.total_count)


def percent_of_total_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = L.count_labelled(L.gender_labels_flagged(register_lines(spark, tables_dir, ())), "gender")
    return A.sort_by_key(A.percent_of_total(counts, float32=False), "gender")


def sort_by_key_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentions = L.origin_mentions_flagged(register_lines(spark, tables_dir, ()))
    counts = _checked(A.count_by(mentions, BAD, "origin"), 3)
    return counts.transform(lambda df: A.sort_by_key(df, "origin"))


# ------------------------------------------------------------ reference SQL

TO_RECORDS_SQL = "WITH " + S.VISIBLE_LINES_CTE + """
SELECT line_id, f[1] AS name, f[2] AS genders, f[3] AS origins FROM fields ORDER BY line_id
"""

SPLIT_VALUES_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, el AS (SELECT line_id, {S.split_list('f[3]')} AS a FROM fields),
ex AS (SELECT line_id, unnest(range(len(a))) AS i, a FROM el)
SELECT line_id, i::INT AS pos, a[i + 1] AS value FROM ex ORDER BY line_id, pos
"""

EXPLODE_VALUES_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
SELECT line_id, unnest({S.split_list('f[3]')}) AS origin FROM fields ORDER BY line_id
"""

KEEP_SINGLE_VALUED_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
SELECT line_id, f[2] AS genders FROM fields WHERE len({S.split_list('f[2]')}) = 1 ORDER BY line_id
"""

TOTAL_COUNT_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
SELECT count(*)::BIGINT AS total FROM fields WHERE len({S.split_list('f[2]')}) = 1
"""

NORMALIZE_VALUES_SQL = LT.ORIGIN_MENTIONS_SQL
WITH_VALUE_COUNT_SQL = LT.ORIGIN_COUNT_PER_LINE_SQL
LABEL_BY_PREFIX_SQL = LT.GENDER_LABELS_SQL
COUNT_BY_SQL = R.COUNT_BY_ORIGIN_SQL
SORT_BY_KEY_SQL = R.COUNT_BY_ORIGIN_SQL
PERCENT_OF_TOTAL_SQL = R.GENDER_PERCENTAGE_EXACT_SQL
