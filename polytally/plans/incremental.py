"""Keep the origin report current as register files and late lines arrive.

Lines are read as a stream of the files that land in the line table's folder, so
each is counted once, however late it comes and whatever stops happened before.
Counts are kept per register file. Which of these are visible is decided when the
table is read, so a file that becomes known after its lines still counts.

A batch that holds a malformed line of a visible file fails and leaves the stored
table as it was. See :mod:`polytally.streaming.tables` for how it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.operators.joins import join_bounded
from polytally.plans import lines as L
from polytally.plans import reports as R
from polytally.session import work_dir
from polytally.sources.register import name_files, table_path, visible_files
from polytally.streaming import tables as ST

LINES_SCHEMA = "line_id long, file_id long, line_no int, value string, received_at timestamp"
COUNTS_SCHEMA = f"{V.BAD} boolean, file_id long, origin string, n long"


def file_origin_counts(lines: DataFrame) -> DataFrame:
    """``_bad, file_id, origin, n`` of all lines; malformed ones are counted under ``_bad``."""
    cleaned = lines.select("file_id", T.strip_bom("value", "line_no").alias("value"))
    return A.count_by(L.origin_mentions_flagged(cleaned, ("file_id",)), V.BAD, "file_id", "origin")


def checked(counts: DataFrame, files: DataFrame) -> DataFrame:
    """``counts`` with ``shown``, whether the file is visible; fails on malformed lines of visible files."""
    shown = visible_files(files).select("file_id", F.lit(True).alias("shown")).distinct()
    marked = join_bounded(counts, shown, "file_id", "left")
    marked = marked.withColumn("_malformed", F.col(V.BAD) & F.col("shown").isNotNull())
    return V.fail_if_flagged(marked, L.SHORT_FOR_ORIGINS, "_malformed")


def update_origin_counts(spark: SparkSession, source: str, files: DataFrame, folder: str, files_per_batch: int = ST.FILES_PER_BATCH) -> None:
    """Counts the lines of all files at ``source`` that the table in ``folder`` has not seen."""
    counts = file_origin_counts(ST.file_stream(spark, source, LINES_SCHEMA, files_per_batch))
    ST.follow(counts, folder, lambda batch: checked(batch, files).select(*counts.columns))


def stored_origin_counts(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """``origin, n`` over the visible ones of ``files``. A file's count only grows, so the greatest is the present one."""
    rows = ST.changes(spark, folder, COUNTS_SCHEMA)
    present = rows.groupBy(V.BAD, "file_id", "origin").agg(F.max("n").alias("n"))
    return checked(present, files).where("shown").groupBy("origin").agg(F.sum("n").alias("n"))


def incremental_count_by_origin(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """``origin, n`` from the stored table after counting every line that has arrived."""
    folder = folder or work_dir(spark, "incremental-count-by-origin")
    files = name_files(spark, tables_dir)
    update_origin_counts(spark, table_path(tables_dir, "name_lines") + "*", files, folder)
    return stored_origin_counts(spark, files, folder).orderBy("origin")


# ------------------------------------------------------------ reference SQL

# Once every line is counted the stored table equals the batch origin report.
INCREMENTAL_COUNT_BY_ORIGIN_SQL = R.COUNT_BY_ORIGIN_SQL
