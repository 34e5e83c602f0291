"""Delivered files: listing, line-count audit and re-delivery detection.

``name_files`` has one row per file and ``name_lines`` one row per line. Line
counts are a partial aggregation per ``file_id`` (a file holding a third of
all lines still costs one partial row per task), and only per-file rows are
ever joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polytally.functions.arith import pct_exact
from polytally.functions.text import is_visible_path, strip_bom
from polytally.operators import aggregates as A
from polytally.operators.joins import join_bounded, semi_join_bounded
from polytally.session import checkpoint_root
from polytally.sources.register import file_line_counts, name_files, name_lines, visible_files


def input_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, file_path, read, lines``: every delivered file, whether the
    register jobs read it, and its number of stored lines (0 when none)."""
    files = name_files(spark, tables_dir).select("file_id", "file_path")
    counts = file_line_counts(name_lines(spark, tables_dir).select("file_id"))
    listed = files.join(counts, "file_id", "left")
    return A.sort_by_key(
        listed.select(
            "file_id",
            "file_path",
            is_visible_path("file_path").alias("read"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        ),
        "file_id",
    )


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, declared_lines, lines, status`` for every read file.

    ``status`` is ``undeclared`` (no announced count), ``match`` or ``mismatch``.
    """
    files = visible_files(name_files(spark, tables_dir)).select("file_id", "declared_lines")
    counts = file_line_counts(name_lines(spark, tables_dir).select("file_id"))
    audited = files.join(counts, "file_id", "left").withColumn(
        "lines", F.coalesce("lines", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("declared_lines").isNull(), F.lit("undeclared"))
        .when(F.col("declared_lines") == F.col("lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return A.sort_by_key(
        audited.select("file_id", "declared_lines", "lines", status.alias("status")), "file_id"
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """``file_id, n_lines, h1, h2``: an order-aware fingerprint of each file's content.

    Two independent 64-bit hashes of ``(line_no, value)`` are summed per file as
    exact decimals, so equal content always gives equal fingerprints and the
    aggregation is partial (one row per file per task).
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), "value", "line_no").cast("decimal(20,0)")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, original_file_id``: read files whose lines repeat an earlier file's.

    Files order by ``delivered_at`` then ``file_id``. Candidates share a content
    fingerprint with the first file of their group. The per-file candidate
    table is checkpointed, so the fingerprint pass over the lines runs once.
    Each candidate is then verified line by line in one more pass: the lines of
    candidates and originals are tagged with their group's original and
    shuffled on ``(original_file_id, line_no)``, where every candidate line is
    compared with the original's line (a window over that key, so copies never
    pair with each other and a file copied many times is streamed, not paired).
    """
    checkpoint_root(spark)
    files = visible_files(name_files(spark, tables_dir)).select("file_id", "delivered_at")
    lines = name_lines(spark, tables_dir).select("file_id", "line_no", "value")
    lines = semi_join_bounded(lines, files, "file_id").select(
        "file_id", "line_no", strip_bom("value", "line_no").alias("value")
    )
    prints = content_fingerprints(lines).join(files, "file_id")
    order = F.struct("delivered_at", "file_id")
    firsts = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min_by("file_id", order).alias("original_file_id")
    )
    candidates = (
        prints.join(firsts, ["n_lines", "h1", "h2"])
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "n_lines")
        .checkpoint()
    )
    # A file has one fingerprint, so it is either a candidate or the original
    # of its group: the tag table is unique on file_id.
    tags = candidates.select("file_id", "original_file_id", "n_lines", F.lit(False).alias("is_original"))
    tags = tags.unionByName(
        candidates.select(
            F.col("original_file_id").alias("file_id"),
            "original_file_id",
            F.lit(None).cast("long").alias("n_lines"),
            F.lit(True).alias("is_original"),
        ).distinct()
    )
    tagged = join_bounded(lines, tags, "file_id")
    same_line = Window.partitionBy("original_file_id", "line_no")
    original_value = F.max(F.when(F.col("is_original"), F.col("value"))).over(same_line)
    original_lines = F.count_if(F.col("is_original")).over(same_line)
    compared = tagged.select(
        "file_id",
        "original_file_id",
        "n_lines",
        "is_original",
        ((original_lines == 1) & (F.col("value") == original_value)).alias("equal"),
    ).where(~F.col("is_original"))
    matched = compared.groupBy("file_id", "original_file_id", "n_lines").agg(
        F.count_if("equal").alias("equal_lines")
    )
    verified = matched.where(F.col("equal_lines") == F.col("n_lines"))
    return A.sort_by_key(verified.select("file_id", "original_file_id"), "file_id")


def redelivered_line_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, lines, repeated_lines, pct, source_file_id, source_lines`` per read file
    that repeats lines of earlier files.

    A line is repeated when an earlier file (by ``delivered_at``, then
    ``file_id``) holds a line with the same value (a leading U+FEFF on line 1
    removed). ``pct`` is the exact truncated share of repeated lines;
    ``source_file_id`` is the earlier file that first held most of them (ties:
    the earlier file), with ``source_lines`` of them. Files without repeated
    lines give no row; complete copies are also listed by
    :func:`redelivered_files`.

    Lines are first counted per ``(file_id, value)`` (a partial aggregation,
    so a value repeated on millions of lines costs one row per file and
    task); one shuffle on the value then gives every such row its value's
    first file (a window whose group holds one row per file with that value),
    and one aggregation per file sums them. No pair of files is formed.
    """
    files = visible_files(name_files(spark, tables_dir)).select("file_id", "delivered_at")
    lines = name_lines(spark, tables_dir).select("file_id", "line_no", "value")
    lines = semi_join_bounded(lines, files, "file_id").select(
        "file_id", strip_bom("value", "line_no").alias("value")
    )
    per_value = join_bounded(
        lines.groupBy("file_id", "value").agg(F.count(F.lit(1)).alias("n")), files, "file_id"
    )
    first = F.min(F.struct("delivered_at", "file_id")).over(Window.partitionBy("value"))
    marked = per_value.select("file_id", "n", first.alias("_src"))
    by_source = marked.groupBy("file_id", "_src").agg(F.sum("n").alias("n"))
    repeat = F.col("_src.file_id") != F.col("file_id")
    # Most lines first; among equals the earlier source (negated order keys).
    # The file's own row (its new lines) has no rank and is never chosen.
    best = F.when(
        repeat,
        F.struct(
            F.col("n").alias("n"),
            (-F.unix_micros("_src.delivered_at")).alias("_at"),
            (-F.col("_src.file_id")).alias("_id"),
        ),
    )
    per_file = by_source.groupBy("file_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(repeat, F.col("n"))).alias("repeated_lines"),
        F.max_by("_src.file_id", best).alias("source_file_id"),
        F.max(best).getField("n").alias("source_lines"),
    )
    out = per_file.where(F.col("repeated_lines").isNotNull()).select(
        "file_id",
        F.col("lines").cast("long").alias("lines"),
        F.col("repeated_lines").cast("long").alias("repeated_lines"),
        pct_exact("repeated_lines", "lines").cast("int").alias("pct"),
        "source_file_id",
        F.col("source_lines").cast("long").alias("source_lines"),
    )
    return A.sort_by_key(out, "file_id")


# ------------------------------------------------------------ reference SQL

_VISIBLE_FILES = """
vf AS (SELECT * FROM name_files
       WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
                  OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))),
lc AS (SELECT file_id, count(*)::BIGINT AS lines FROM name_lines GROUP BY 1)
"""

INPUT_FILE_LISTING_SQL = "WITH " + _VISIBLE_FILES + """
SELECT f.file_id, f.file_path,
       NOT (starts_with(regexp_extract(f.file_path, '[^/]*$'), '_')
            OR starts_with(regexp_extract(f.file_path, '[^/]*$'), '.')) AS read,
       coalesce(lc.lines, 0)::BIGINT AS lines
FROM name_files f LEFT JOIN lc USING (file_id) ORDER BY 1
"""

FILE_AUDIT_SQL = "WITH " + _VISIBLE_FILES + """
SELECT vf.file_id, vf.declared_lines, coalesce(lc.lines, 0)::BIGINT AS lines,
       CASE WHEN vf.declared_lines IS NULL THEN 'undeclared'
            WHEN vf.declared_lines = coalesce(lc.lines, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM vf LEFT JOIN lc USING (file_id) ORDER BY 1
"""

REDELIVERED_FILES_SQL = "WITH " + _VISIBLE_FILES + """
, l AS (SELECT file_id, line_no,
               CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                    ELSE value END AS value
        FROM name_lines WHERE file_id IN (SELECT file_id FROM vf)),
c AS (SELECT file_id, string_agg(line_no::VARCHAR || chr(1) || value, chr(2) ORDER BY line_no) AS body,
             count(*) AS n FROM l GROUP BY 1),
r AS (SELECT c.file_id, c.body, vf.delivered_at,
             first_value(c.file_id) OVER (PARTITION BY c.body ORDER BY vf.delivered_at, c.file_id) AS orig
      FROM c JOIN vf USING (file_id))
SELECT file_id, orig AS original_file_id FROM r WHERE file_id <> orig ORDER BY 1
"""

REDELIVERED_LINE_OVERLAP_SQL = "WITH " + _VISIBLE_FILES + """
, l AS (SELECT file_id,
               CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                    ELSE value END AS value
        FROM name_lines WHERE file_id IN (SELECT file_id FROM vf)),
fv AS (SELECT l.file_id, l.value, vf.delivered_at, count(*) AS n
       FROM l JOIN vf USING (file_id) GROUP BY 1, 2, 3),
fi AS (SELECT value, first(file_id ORDER BY delivered_at, file_id) AS src FROM fv GROUP BY 1),
rp AS (SELECT fv.file_id, fi.src, sum(fv.n) AS n FROM fv JOIN fi USING (value)
       WHERE fi.src <> fv.file_id GROUP BY 1, 2),
tot AS (SELECT file_id, sum(n) AS lines FROM fv GROUP BY 1),
best AS (SELECT rp.file_id, rp.src, rp.n, sum(rp.n) OVER (PARTITION BY rp.file_id) AS repeated,
                row_number() OVER (PARTITION BY rp.file_id ORDER BY rp.n DESC, s.delivered_at, rp.src) AS r
         FROM rp JOIN vf s ON s.file_id = rp.src)
SELECT b.file_id, t.lines::BIGINT AS lines, b.repeated::BIGINT AS repeated_lines,
       (b.repeated * 100 // t.lines)::INT AS pct, b.src AS source_file_id, b.n::BIGINT AS source_lines
FROM best b JOIN tot t USING (file_id) WHERE b.r = 1 ORDER BY 1
"""
