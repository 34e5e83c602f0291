"""Report files: the register's text outputs and the one-pass report bundle.

A report file holds ``key<TAB>value`` lines in key order, with no header,
quoting or escaping, in a folder that must not exist yet.

``name_report_bundle`` computes the four register reports from one read of
the lines: every line is turned into its report rows (one per origin element,
one for its number of origins, one for its gender label) by a single explode,
and one aggregation counts them all. The gender percentages are derived from
the gender counts. The whole bundle is written by one Spark job, partitioned
by report, so either all four folders appear or none does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.functions.arith import pct_float32
from polytally.operators import values as V
from polytally.operators.positions import with_positions
from polytally.plans import lines as L
from polytally.plans import reports as R
from polytally.plans import sql as S
from polytally.session import checkpoint_root, work_dir
from polytally.sources.register import register_lines
from polytally.sources.text_files import key_value_lines, write_key_values

BAD = V.BAD

# Names of the four register reports, as used by the bundle and the command line.
REPORTS = ("origin", "origin_count", "gender", "gender_pct")


def write_origin_counts(lines: DataFrame, output_dir: str) -> None:
    """Write the origin report (``origin<TAB>n``, ordered by UTF-8 bytes) to a new folder."""
    write_key_values(R.origin_counts_of(lines), output_dir, "origin", "n")


def read_text_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """``pos, line``: every line of the text files at ``path`` with its 1-based position."""
    return with_positions(spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")).select("pos", "line")


def origin_counts_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the origin report as text and read the written file back, line by line.

    ``output_dir`` must not exist; by default a new folder under the session's
    checkpoint folder is used.
    """
    out = output_dir or work_dir(spark, "origin-counts-text")
    write_origin_counts(register_lines(spark, tables_dir, ()), out)
    return read_text_with_positions(spark, out).orderBy("pos")


def report_rows(lines: DataFrame) -> DataFrame:
    """``report, key, value`` of all four register reports, from one pass over ``lines``.

    The aggregated counts are computed once and kept in the session's
    checkpoint folder (a few rows per distinct key); the percentages are
    derived from that copy, so the lines are read exactly once. Fails (before
    anything is returned) on a line with fewer than three fields or an origins
    field made only of commas.
    """
    checkpoint_root(lines.sparkSession)
    recs = V.to_records(lines, {"genders": L.GENDERS, "origins": L.ORIGINS})
    split = recs.select(BAD, L.origins_list("origins").alias("_el"), L.gender_label("genders").alias("gender"))
    counted = split.select(
        BAD, "_el", F.size("_el").alias("_n"), V.value_count("_el").alias("n_origins"), "gender"
    )
    # Every line becomes one array: its raw origin elements, then its number
    # of origins, then its gender label when it has one. A plain posexplode
    # (no per-element lambda) tells the reports apart by position, and the
    # origin keys are cleaned after the explode, inside generated code.
    tokens = F.concat(
        "_el",
        F.array(F.col("n_origins").cast("string")),
        F.when(F.col("gender").isNotNull(), F.array("gender")).otherwise(F.array().cast("array<string>")),
    )
    bad = F.col(BAD) | F.col("n_origins").isNull()
    exploded = counted.select(
        bad.alias(BAD),
        "_n",
        F.posexplode(F.when(bad, F.array(F.lit(None).cast("string"))).otherwise(tokens)).alias("_pos", "_tok"),
    )
    code = (
        F.when(F.col(BAD), F.lit(None))
        .when(F.col("_pos") < F.col("_n"), F.lit(0))
        .when(F.col("_pos") == F.col("_n"), F.lit(1))
        .otherwise(F.lit(2))
    )
    keyed = exploded.select(BAD, code.cast("tinyint").alias("_code"), "_tok")
    key = F.when(F.col("_code") == 0, T.clean_key("_tok")).otherwise(F.col("_tok"))
    coded = keyed.groupBy(BAD, "_code", key.alias("key")).agg(F.count(F.lit(1)).alias("value"))
    names = F.array(*[F.lit(r) for r in ("origin", "origin_count", "gender")])
    counts = coded.select(
        BAD, F.element_at(names, F.col("_code").cast("int") + 1).alias("report"), "key", "value"
    )
    checked = V.fail_if_flagged(counts, L.SHORT_OR_NO_FIRST_ORIGIN).checkpoint()
    genders = checked.where(F.col("report") == "gender")
    total = genders.agg(F.sum("value").cast("long")).scalar()
    pct = genders.select(
        F.lit("gender_pct").alias("report"), "key", pct_float32(F.col("value"), total).cast("long").alias("value")
    )
    return checked.unionByName(pct)


def write_report_rows(rows: DataFrame, output_dir: str) -> None:
    """Write each report to ``output_dir/report=<name>/`` as one ``key<TAB>value`` file.

    One job writes all folders (and refuses an existing ``output_dir``), so a
    failure leaves no partial bundle. Keys are in UTF-8 byte order, except the
    number-of-origins report, which is in numeric order.
    """
    numeric = F.when(F.col("report") == "origin_count", F.col("key").cast("long"))
    ordered = rows.repartition("report").sortWithinPartitions("report", numeric, "key")
    ordered.select("report", key_value_lines(ordered, "key", "value")).write.mode(
        "errorifexists"
    ).partitionBy("report").text(output_dir)


def name_report_bundle(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``report, key, value`` of the four register reports from one read of the lines.

    The rows, computed before anything is written (so a failing report writes
    nothing), go to one folder per report in ``output_dir``, by default a new
    folder in the session's checkpoint folder.
    """
    rows = report_rows(register_lines(spark, tables_dir, ()))
    write_report_rows(rows, output_dir or work_dir(spark, "name-reports"))
    return rows.orderBy("report", "key")


def run_report(spark: SparkSession, report: str, lines: DataFrame, output_dir: str) -> None:
    """Compute one register report from ``lines`` and write it to a new folder."""
    if report == "origin":
        write_key_values(R.origin_counts_of(lines), output_dir, "origin", "n")
    elif report == "origin_count":
        write_key_values(R.origin_histogram_of(lines), output_dir, "n_origins", "n")
    elif report == "gender":
        write_key_values(R.gender_counts_of(lines), output_dir, "gender", "n")
    elif report == "gender_pct":
        write_key_values(R.gender_percentage_of(lines), output_dir, "gender", "pct")
    elif report == "bundle":
        write_report_rows(report_rows(lines), output_dir)
    else:
        raise ValueError(f"unknown report {report!r}; expected one of {REPORTS + ('bundle',)}")


# ------------------------------------------------------------ reference SQL

ORIGIN_COUNTS_TEXT_SQL = R.ORIGIN_ELEMENTS_SQL + f"""
, c AS (SELECT {S.clean_key('e')} AS origin, count(*)::BIGINT AS n FROM el GROUP BY 1)
SELECT row_number() OVER (ORDER BY origin)::BIGINT AS pos, origin || chr(9) || n::VARCHAR AS line
FROM c ORDER BY pos
"""

NAME_REPORT_BUNDLE_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, p AS (SELECT {S.split_list('f[3]')} AS o, {S.gender_label(S.split_list('f[2]'))} AS gender FROM fields),
oc AS (SELECT 'origin' AS report, {S.clean_key('e')} AS key, count(*)::BIGINT AS value
       FROM (SELECT unnest(o) AS e FROM p) GROUP BY 2),
hc AS (SELECT 'origin_count' AS report, (CASE WHEN o[1] = '' THEN 0 ELSE len(o) END)::VARCHAR AS key,
              count(*)::BIGINT AS value FROM p GROUP BY 2),
gc AS (SELECT 'gender' AS report, gender AS key, count(*)::BIGINT AS value
       FROM p WHERE gender IS NOT NULL GROUP BY 2),
gp AS (SELECT 'gender_pct' AS report, key,
              trunc(value::FLOAT * 100::FLOAT / (SELECT sum(value) FROM gc)::FLOAT)::BIGINT AS value FROM gc)
SELECT * FROM oc UNION ALL SELECT * FROM hc UNION ALL SELECT * FROM gc UNION ALL SELECT * FROM gp
ORDER BY 1, 2
"""
