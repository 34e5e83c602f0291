"""The first-name register as stored tables.

A register folder holds Parquet tables:

* ``name_files``: one row per delivered file (``file_id``, ``file_path``,
  ``sender``, ``delivered_at``, ``declared_lines``);
* ``name_lines``: one row per line of a delivered file (``line_id``,
  ``file_id``, ``line_no``, ``value``, ``received_at``);
* ``inbox_lines``: lines sent one at a time (``msg_id``, ``sender``,
  ``sent_at``, ``received_at``, ``value``);
* ``name_records``: a typed register with list columns.

Only the columns a job needs are selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions.text import is_visible_path, strip_bom
from polytally.operators.joins import semi_join_bounded


# A scan is split into tasks of 128 MB, so one of fewer tasks than this reads a few GB at most.
SPREAD_BELOW_TASKS = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    A table stored as a few large row groups, or as unsplittable compressed
    files, is scanned by a few tasks only; everything after the scan would run
    on those few cores. Only inputs of fewer than ``SPREAD_BELOW_TASKS`` tasks are
    hash-partitioned on all their columns (rows of one file or one repeated
    value still spread out); a large table is never shuffled for this, however
    many cores the cluster has.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(want, SPREAD_BELOW_TASKS):
        return df.repartition(want, *df.columns)
    return df


def parse_barrier(value: Column) -> Column:
    """``value`` itself, produced by a one-element generator.

    Filters on columns parsed from a generated column stay above the
    generator. Without it the optimizer pushes every filter on a parsed field
    (with the whole parse copied into it) below the visible-file join and the
    re-spreading of the input, into the scan, where it runs before the work is
    spread over the cluster and is evaluated again by the projection above.
    """
    return F.explode(F.array(value))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def name_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_files")


def name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_lines")


def inbox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inbox_lines")


def name_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_records")


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose base name does not start with ``_`` or ``.``."""
    return files.where(is_visible_path("file_path"))


def visible_lines_of(
    lines: DataFrame,
    files: DataFrame,
    columns: tuple[str, ...] = ("line_id", "file_id", "line_no"),
) -> DataFrame:
    """Lines of visible files, with one U+FEFF removed from the start of line 1.

    Lines whose ``file_id`` has no file row are not read. Nothing is dropped
    for its content. The visible file ids are joined as a left semi join,
    broadcast only after a check of their size; beyond the limit Spark shuffles both sides and AQE splits the partition of a
    hot file (one file holding much of the data).
    """
    keep = [c for c in columns if c != "value"]
    need = set(keep) | {"file_id", "line_no", "value"}
    picked = spread(lines.select(*[c for c in lines.columns if c in need]))
    shown = visible_files(files).select("file_id")
    visible = semi_join_bounded(picked, shown, "file_id")
    return visible.select(*keep, parse_barrier(strip_bom("value", "line_no")).alias("value"))


def register_lines(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] = ("line_id", "file_id", "line_no"),
) -> DataFrame:
    """The lines the register reports read, from a register folder."""
    return visible_lines_of(
        name_lines(spark, tables_dir), name_files(spark, tables_dir), columns
    )


def file_line_counts(lines: DataFrame) -> DataFrame:
    """``(file_id, lines)``: stored lines per file (partial aggregation absorbs hot files)."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
