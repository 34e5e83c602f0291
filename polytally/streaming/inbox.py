"""Inbox reports maintained from the inbox read as a stream.

Each report is one streaming query: messages are classified, resent ones are
dropped by their id however late the copy comes, and what is left is counted per
key. Messages that a report cannot use travel along as keys of their own and end
up in its quarantine. See :mod:`polytally.streaming.tables` for how results are
stored and resumed.

Every message id stays in the state, which :func:`polytally.session.tune` keeps in
RocksDB, so it may outgrow the executors' memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.functions.arith import pct_float32
from polytally.operators import values as V
from polytally.plans import inbox as IN
from polytally.plans import lines as L
from polytally.session import work_dir
from polytally.sources.register import table_path
from polytally.streaming import tables as ST

INBOX_SCHEMA = "msg_id long, sender string, sent_at timestamp, received_at timestamp, value string"
REFUSED = "struct<msg_id: long, sender: string, received_at: timestamp, value: string, reason: string>"


@dataclass(frozen=True)
class StreamReport:
    """What a report counts: messages per ``keys``, or their origin elements with ``each_origin``.

    ``schema`` lists the key columns, ``origin`` last if there is one."""

    schema: str
    keys: Callable[[], dict[str, Column]] = dict
    each_origin: bool = False
    min_fields: int = 3
    check_origins: bool = True


def _field(position: int) -> Column:
    return F.get(T.leading_fields("value", ";", 3), position)


ORIGIN_COUNTS = StreamReport("origin string", each_origin=True)
ORIGIN_HISTOGRAM = StreamReport("n_origins int", lambda: {"n_origins": V.value_count(L.origins_list(_field(2)))})
GENDER_COUNTS = StreamReport("gender string", lambda: {"gender": L.gender_label(_field(1))}, min_fields=2, check_origins=False)
HOURLY_ORIGIN_COUNTS = StreamReport(
    "hour_start timestamp, origin string",
    lambda: {"hour_start": F.timestamp_seconds(3600 * F.floor(F.unix_seconds("sent_at") / 3600))},
    each_origin=True,
)


def refused(min_fields: int = 3, origins: bool = True) -> Column:
    """The message with the reason why it cannot be used; null for a usable one."""
    status = IN.message_status("value", min_fields, origins)
    return F.when(status != "ok", F.struct("msg_id", "sender", "received_at", "value", status.alias("reason")))


def keyed_counts(stream: DataFrame, report: StreamReport) -> DataFrame:
    """``refused``, the report's keys and ``n``, over distinct messages.

    Only ids, keys and short lists reach the state; raw lines do for refused messages."""
    elements = L.origins_list(_field(2)) if report.each_origin else F.array(F.lit(""))
    marked = stream.withColumn("refused", refused(report.min_fields, report.check_origins))
    usable = F.col("refused").isNull()
    keys = {name: F.when(usable, key).alias(name) for name, key in report.keys().items()}
    listed = F.when(usable, elements).otherwise(F.array(F.lit(""))).alias("elements")
    messages = marked.select("msg_id", "refused", *keys.values(), listed).dropDuplicates(["msg_id"])
    rows = messages.select("refused", *keys, F.explode("elements").alias("element"))
    names = list(keys)
    if report.each_origin:
        rows = rows.withColumn("origin", F.when(usable, T.clean_key("element")))
        names.append("origin")
    return rows.groupBy("refused", *names).agg(F.count(F.lit(1)).alias("n"))


def run_inbox_report(spark: SparkSession, source: str, folder: str, report: StreamReport, files_per_batch: int = ST.FILES_PER_BATCH) -> None:
    """Counts every inbox file at ``source`` that the table in ``folder`` has not seen, then stops."""
    ST.follow(keyed_counts(ST.file_stream(spark, source, INBOX_SCHEMA, files_per_batch), report), folder)


def stored_counts(spark: SparkSession, folder: str, report: StreamReport) -> DataFrame:
    """The report's keys and ``n``. A count only grows, so the greatest is the present one."""
    rows = ST.changes(spark, folder, f"refused {REFUSED}, {report.schema}, n long").where(F.col("refused").isNull())
    keys = [name for name in rows.columns if name not in ("refused", "n")]
    return rows.groupBy(*keys).agg(F.max("n").alias("n"))


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """``msg_id, sender, received_at, value, reason`` of the messages that could not be used."""
    rows = ST.changes(spark, folder, f"refused {REFUSED}").where(F.col("refused").isNotNull())
    return rows.select("refused.*").distinct()


def inbox_source(tables_dir: str) -> str:
    """The inbox of a register folder as a stream source (a glob: file or folder alike)."""
    return table_path(tables_dir, "inbox_lines") + "*"


# ------------------------------------------------------------------ jobs


def _streamed(spark: SparkSession, tables_dir: str, report: StreamReport, folder: str) -> DataFrame:
    run_inbox_report(spark, inbox_source(tables_dir), folder, report)
    return stored_counts(spark, folder, report)


def streaming_count_by_origin(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """``origin, n``: origin mentions of usable inbox messages, maintained from the stream."""
    counts = _streamed(spark, tables_dir, ORIGIN_COUNTS, folder or work_dir(spark, "streaming-count-by-origin"))
    return counts.orderBy("origin")


def streaming_origin_count_histogram(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """``n_origins, n``: usable inbox messages per number of origins, from the stream."""
    counts = _streamed(spark, tables_dir, ORIGIN_HISTOGRAM, folder or work_dir(spark, "streaming-origin-count-histogram"))
    return counts.orderBy("n_origins")


def gender_shares(counts: DataFrame) -> DataFrame:
    """``gender, pct``: float32-truncated shares from ``gender, n`` counts; messages without a label don't count."""
    labelled = counts.where(F.col("gender").isNotNull())
    total = labelled.agg(F.sum("n").cast("long")).scalar()
    return labelled.select("gender", pct_float32(F.col("n"), total).alias("pct")).orderBy("gender")


def streaming_gender_percentage(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """``gender, pct``: each label's share of single-gender inbox messages, from the stream."""
    return gender_shares(_streamed(spark, tables_dir, GENDER_COUNTS, folder or work_dir(spark, "streaming-gender-percentage")))


def streaming_hourly_origin_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """``hour_start, origin, n``: origin mentions per UTC hour of ``sent_at``.

    A late message (received days after it was sent) is added to its own, earlier hour."""
    counts = _streamed(spark, tables_dir, HOURLY_ORIGIN_COUNTS, folder or work_dir(spark, "streaming-hourly-origin-counts"))
    return counts.orderBy("hour_start", "origin")


# ------------------------------------------------------------ reference SQL
# What each stored table holds once the whole inbox has been read.

STREAMING_COUNT_BY_ORIGIN_SQL = IN.INBOX_COUNT_BY_ORIGIN_SQL

STREAMING_ORIGIN_COUNT_HISTOGRAM_SQL = "WITH " + IN.MESSAGES_CTE + """
, o AS (SELECT (CASE WHEN f2 <> '' AND rtrim(f2, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(f2, ','), ',') END) AS a FROM st WHERE status = 'ok')
SELECT (CASE WHEN a[1] = '' THEN 0 ELSE len(a) END)::INT AS n_origins, count(*)::BIGINT AS n
FROM o GROUP BY 1 ORDER BY 1
"""

STREAMING_GENDER_PERCENTAGE_SQL = "WITH " + IN.MESSAGES_CTE + """
, g AS (SELECT (CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ';'), ';') END)[2] AS f1
        FROM st WHERE value IS NOT NULL AND n_fields >= 2),
l AS (SELECT (CASE WHEN f1 <> '' AND rtrim(f1, ',') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(f1, ','), ',') END) AS a FROM g),
c AS (SELECT CASE WHEN starts_with(a[1], 'm') THEN 'male' ELSE 'female' END AS gender,
             count(*)::BIGINT AS n FROM l WHERE len(a) = 1 GROUP BY 1)
SELECT gender, trunc(n::FLOAT * 100::FLOAT / (SELECT sum(n) FROM c)::FLOAT)::INT AS pct
FROM c ORDER BY 1
"""

STREAMING_HOURLY_ORIGIN_COUNTS_SQL = "WITH " + IN.MESSAGES_CTE + """
, el AS (SELECT date_trunc('hour', sent_at) AS hour_start,
                unnest(CASE WHEN f2 <> '' AND rtrim(f2, ',') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(f2, ','), ',') END) AS e
         FROM st WHERE status = 'ok')
SELECT hour_start,
       (CASE WHEN e = '' THEN '?' ELSE regexp_replace(e, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END)
       AS origin, count(*)::BIGINT AS n
FROM el GROUP BY 1, 2 ORDER BY 1, 2
"""
