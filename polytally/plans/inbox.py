"""The inbox: single lines sent one at a time, possibly resent.

Rows with equal ``msg_id`` are copies of one message. Deduplication is a
hash aggregation on ``msg_id`` with partial aggregation, so many copies of one
message collapse inside each task before the shuffle. Unusable messages are
set aside with a reason instead of failing the job.

Message status (first match wins): ``null_value``; ``too_few_fields`` when the
line has fewer than three ``;`` fields after trailing empty fields are
dropped; ``no_origin_values`` when field 2 is non-empty and made only of
commas; otherwise ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import aggregates as A
from polytally.plans import lines as L
from polytally.session import work_dir
from polytally.sources.register import inbox_lines
from polytally.sources.stored import written

MESSAGE_COLUMNS = ("msg_id", "sender", "sent_at", "received_at", "value")


def dedupe_messages(inbox: DataFrame) -> DataFrame:
    """Each message once. Copies are equal rows, so all columns are the key and a
    hash aggregation does it without sorting."""
    return inbox.distinct()


def message_status(value: Column | str, min_fields: int = 3, origins: bool = True) -> Column:
    """The status of a raw inbox line (see the module docstring)."""
    v = T._col(value)
    n = T.field_count(v, ";")
    status = F.when(v.isNull(), F.lit("null_value")).when(n < min_fields, F.lit("too_few_fields"))
    if origins:
        field2 = F.get(T.leading_fields(v, ";", 3), 2)
        status = status.when(T.only_separators(field2, ","), F.lit("no_origin_values"))
    return status.otherwise(F.lit("ok"))


def classify(messages: DataFrame, min_fields: int = 3, origins: bool = True) -> DataFrame:
    """Add ``n_fields`` (null for a null value) and ``status`` to deduplicated messages."""
    return messages.withColumn("n_fields", T.field_count("value", ";")).withColumn(
        "status", message_status("value", min_fields, origins)
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    """``msg_id, sender, received_at, value, reason`` of messages whose status is not ``ok``."""
    bad = classified.where(F.col("status") != "ok")
    return bad.select("msg_id", "sender", "received_at", "value", F.col("status").alias("reason"))


def usable_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "ok")


def origin_mentions_of_messages(usable: DataFrame, *keys: str) -> DataFrame:
    """``keys..., origin``: one row per origin element (field 2) of usable messages."""
    parts = usable.select(*keys, F.get(T.leading_fields("value", ";", 3), 2).alias("origins"))
    elements = parts.select(*keys, F.explode(L.origins_list("origins")).alias("_element"))
    return elements.select(*keys, T.clean_key("_element").alias("origin"))


def origin_counts_of_messages(usable: DataFrame, *keys: str) -> DataFrame:
    """``keys..., origin, n``: origin elements of usable messages."""
    return A.count_by(origin_mentions_of_messages(usable, *keys), *keys, "origin")


# ------------------------------------------------------------------ jobs


def dedupe_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, sender, sent_at, received_at, value``: each message once."""
    return dedupe_messages(inbox_lines(spark, tables_dir).select(*MESSAGE_COLUMNS))


def validate_inbox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, n_fields, status`` for each message.

    Copies are equal rows, so each row is classified first and only
    ``(msg_id, n_fields, status)`` crosses the deduplication shuffle."""
    inbox = inbox_lines(spark, tables_dir).select("msg_id", "value")
    classified = classify(inbox).select("msg_id", "n_fields", "status")
    return dedupe_messages(classified)


def inbox_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Messages the origin reports cannot use, with their raw value and the reason.

    Rows are classified before deduplication, so only unusable messages are
    shuffled. The table is stored in a new folder, by default in the session's
    checkpoint folder, and returned from there."""
    inbox = inbox_lines(spark, tables_dir).select("msg_id", "sender", "received_at", "value")
    return written(dedupe_messages(quarantine_of(classify(inbox))), quarantine_path or work_dir(spark, "inbox-quarantine"))


def inbox_count_by_origin(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """``origin, n`` over usable messages, each message once.

    Copies of a message are equal rows, so each row is classified and its
    origin elements are extracted before deduplication: the shuffle on
    ``msg_id`` then carries a short element array instead of the raw line, which can be
    kilobytes of junk. The unusable messages are first stored in a new folder
    (see :func:`inbox_quarantine`); they never fail the job.
    """
    inbox_quarantine(spark, tables_dir, quarantine_path)
    inbox = inbox_lines(spark, tables_dir).select("msg_id", "value")
    status = message_status("value")
    origins = F.get(T.leading_fields("value", ";", 3), 2)
    keyed = inbox.select(
        "msg_id", F.when(status == "ok", L.origins_list(origins)).alias("elements")
    )
    usable = dedupe_messages(keyed).where(F.col("elements").isNotNull())
    elements = usable.select(F.explode("elements").alias("_element"))
    mentions = elements.select(T.clean_key("_element").alias("origin"))
    return A.sort_by_key(A.count_by(mentions, "origin"), "origin")


# ------------------------------------------------------------ reference SQL

MESSAGES_CTE = r"""
msg AS (SELECT DISTINCT ON (msg_id) msg_id, sender, sent_at, received_at, value FROM inbox_lines),
cls AS (
  SELECT *,
         CASE WHEN value IS NULL THEN NULL
              WHEN value <> '' AND rtrim(value, ';') = '' THEN 0
              ELSE len(string_split(rtrim(value, ';'), ';')) END::INT AS n_fields,
         (CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(value, ';'), ';') END)[3] AS f2
  FROM msg),
st AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN n_fields < 3 THEN 'too_few_fields'
                 WHEN f2 <> '' AND rtrim(f2, ',') = '' THEN 'no_origin_values'
                 ELSE 'ok' END AS status
  FROM cls)
"""

DEDUPE_INBOX_SQL = "WITH " + MESSAGES_CTE + """
SELECT msg_id, sender, sent_at, received_at, value FROM msg ORDER BY msg_id
"""

VALIDATE_INBOX_LINES_SQL = "WITH " + MESSAGES_CTE + """
SELECT msg_id, n_fields, status FROM st ORDER BY msg_id
"""

INBOX_QUARANTINE_SQL = "WITH " + MESSAGES_CTE + """
SELECT msg_id, sender, received_at, value, status AS reason FROM st WHERE status <> 'ok'
ORDER BY msg_id
"""

INBOX_COUNT_BY_ORIGIN_SQL = "WITH " + MESSAGES_CTE + """
, el AS (SELECT unnest(""" + "(CASE WHEN f2 <> '' AND rtrim(f2, ',') = '' THEN []::VARCHAR[] " \
    "ELSE string_split(rtrim(f2, ','), ',') END)" + """) AS e FROM st WHERE status = 'ok')
SELECT (CASE WHEN e = '' THEN '?' ELSE regexp_replace(e, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END)
       AS origin, count(*)::BIGINT AS n
FROM el GROUP BY 1 ORDER BY 1
"""
