"""The typed register: list columns instead of delimited text.

``lines_to_records`` loads visible register lines into the typed layout; the
``record_*`` jobs apply the text reports' key rules to ``name_records``, where
lists may be null, empty or hold null elements:

* a null list reads as one empty element, a null element as an empty one;
* an empty list has no element (and no first element).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.plans import sql as S
from polytally.session import work_dir
from polytally.sources.register import name_records, register_lines
from polytally.sources.stored import written

RECORD_COLUMNS = ("line_id", "file_id", "name", "genders", "origins", "frequency")
STORED_COLUMNS = (
    "line_id long, file_id long, name string, genders array<string>, origins array<string>, "
    "frequency double, value string, status string"
)

# A plain decimal number: optional sign, digits, an optional '.' or ',' decimal
# point with optional digits (or a point followed by digits).
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z"


def parse_decimal(c: Column | str) -> Column:
    """A double for a plain decimal number (``,`` read as the decimal point), else null."""
    c = T._col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), F.regexp_replace(c, ",", ".").cast("double"))


def records_of(lines: DataFrame) -> DataFrame:
    """Typed rows of lines with at least three fields, plus ``_bad`` and the raw ``value`` for the others.

    Columns: ``line_id, file_id, name, genders, origins, frequency, value, _bad``.
    """
    parts = lines.select(
        "line_id",
        "file_id",
        "value",
        T.leading_fields("value", ";", 4).alias("_f"),
        (F.coalesce(T.field_count("value", ";"), F.lit(0)) < 3).alias(V.BAD),
    )
    return parts.select(
        "line_id",
        "file_id",
        F.get("_f", 0).alias("name"),
        T.split_keep_leading(F.get("_f", 1), ",").alias("genders"),
        T.split_keep_leading(F.get("_f", 2), ",").alias("origins"),
        parse_decimal(F.get("_f", 3)).alias("frequency"),
        F.when(F.col(V.BAD), F.col("value")).alias("value"),
        V.BAD,
    )


def lines_to_records(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The visible register lines as typed records; short lines are quarantined, not loaded.

    One pass over the lines writes both into a new folder, by default in the
    session's checkpoint folder: records have ``status`` ``loaded``, lines with too
    few fields have ``short`` and their raw ``value`` (see :func:`short_lines`)."""
    records = records_of(register_lines(spark, tables_dir, ("line_id", "file_id")))
    status = F.when(F.col(V.BAD), "short").otherwise("loaded").alias("status")
    path = output_path or work_dir(spark, "typed-records")
    records.select(*RECORD_COLUMNS, "value", status).write.partitionBy("status").parquet(path)
    return _with_status(spark, path, "loaded").select(*RECORD_COLUMNS)


def short_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_id, value`` of the lines that a load into ``path`` set aside."""
    return _with_status(spark, path, "short").select("line_id", "file_id", "value")


def _with_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    return spark.read.schema(STORED_COLUMNS).parquet(path).where(F.col("status") == status)


# ------------------------------------------------------------------ typed register


def list_or_blank(c: Column | str) -> Column:
    """A null list read as ``[""]`` and null elements as ``""``."""
    a = F.coalesce(T._col(c), F.array(F.lit("")))
    return F.transform(a, lambda e: F.coalesce(e, F.lit("")))


def record_count_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, n``: origin elements of every register record, by the text keys' rules."""
    recs = name_records(spark, tables_dir).select("origins")
    keys = recs.select(F.explode(list_or_blank("origins")).alias("e"))
    return A.sort_by_key(A.count_by(keys.select(T.clean_key("e").alias("origin")), "origin"), "origin")


def record_origin_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_origins, n``: records per number of origins (0 when none or the first is blank)."""
    o = F.col("origins")
    n = (
        F.when(o.isNull() | (F.size(o) == 0), F.lit(0))
        .when(F.coalesce(F.get(o, 0), F.lit("")) == "", F.lit(0))
        .otherwise(F.size(o))
        .cast("int")
    )
    recs = name_records(spark, tables_dir).select(n.alias("n_origins"))
    return A.sort_by_key(A.count_by(recs, "n_origins"), "n_origins")


def _record_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = list_or_blank("genders")
    label = F.when(F.size(g) == 1, T.label_by_prefix(F.get(g, 0), "m", "male", "female"))
    labelled = name_records(spark, tables_dir).select(label.alias("gender"))
    counts = labelled.groupBy("gender").agg(F.count("gender").alias("n"))
    return counts.where(F.col("n") > 0)


def record_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender, n``: single-gender register records per label."""
    return A.sort_by_key(_record_gender_counts(spark, tables_dir), "gender")


def record_gender_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender, pct``: each label's float32-truncated share of single-gender records."""
    shares = A.percent_of_total(_record_gender_counts(spark, tables_dir), float32=True)
    return A.sort_by_key(shares.select("gender", "pct"), "gender")


def latest_records(records: DataFrame) -> DataFrame:
    """The most recent record of each name (greatest ``updated_at``, then ``record_id``).

    A ``max_by`` aggregation: partial per task, so a name with very many
    records never gathers them in one place (no window over the name)."""
    cols = ["record_id", "genders", "origins", "frequency", "updated_at"]
    latest = records.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "record_id")).alias("r")
    )
    return latest.select("name", *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_record_per_name(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """``name, record_id, genders, origins, frequency, updated_at``: the current register.

    It is stored in a new folder, by default in the session's checkpoint folder."""
    current = latest_records(name_records(spark, tables_dir))
    return written(current, output_path or work_dir(spark, "current-register"))


# ------------------------------------------------------------ reference SQL

_BLANKED = """
r AS (SELECT record_id,
             list_transform(coalesce(origins, ['']), lambda x: coalesce(x, '')) AS o,
             list_transform(coalesce(genders, ['']), lambda x: coalesce(x, '')) AS g,
             origins
      FROM name_records)
"""

RECORD_COUNT_BY_ORIGIN_SQL = "WITH " + _BLANKED + f"""
, e AS (SELECT unnest(o) AS e FROM r)
SELECT {S.clean_key('e')} AS origin, count(*)::BIGINT AS n FROM e GROUP BY 1 ORDER BY 1
"""

RECORD_ORIGIN_COUNT_HISTOGRAM_SQL = """
SELECT (CASE WHEN origins IS NULL OR len(origins) = 0 THEN 0
             WHEN coalesce(origins[1], '') = '' THEN 0 ELSE len(origins) END)::INT AS n_origins,
       count(*)::BIGINT AS n
FROM name_records GROUP BY 1 ORDER BY 1
"""

_RECORD_GENDERS = "WITH " + _BLANKED + f"""
, c AS (SELECT {S.gender_label('g')} AS gender, count(*)::BIGINT AS n FROM r
        WHERE len(g) = 1 GROUP BY 1)
"""

RECORD_GENDER_COUNTS_SQL = _RECORD_GENDERS + "SELECT gender, n FROM c ORDER BY 1"

RECORD_GENDER_PERCENTAGE_SQL = _RECORD_GENDERS + """
SELECT gender, trunc(n::FLOAT * 100::FLOAT / (SELECT sum(n) FROM c)::FLOAT)::INT AS pct
FROM c ORDER BY 1
"""

LATEST_RECORD_PER_NAME_SQL = """
SELECT name, record_id, genders, origins, frequency, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, record_id DESC) AS rn
  FROM name_records WHERE name IS NOT NULL)
WHERE rn = 1 ORDER BY name
"""

LINES_TO_RECORDS_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
SELECT line_id, file_id, f[1] AS name, {S.split_list('f[2]')} AS genders,
       {S.split_list('f[3]')} AS origins,
       CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
            THEN replace(f[4], ',', '.')::DOUBLE END AS frequency
FROM fields WHERE len(f) >= 3 ORDER BY line_id
"""
