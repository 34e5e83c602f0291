"""Arrival and source profiles: how late data comes in and where each origin comes from.

* ``late_lines_per_file``: per read file, how many of its lines were stored
  more than an hour after the file's delivery, and the longest delay; this
  sizes the batch span of incremental updates;
* ``inbox_delay_by_sender``: per registry, inbox messages (each once), those
  received more than an hour after they were sent, and the longest delay;
  this shows how late copies and first deliveries come;
* ``inbox_delay_quantiles``: per registry, approximate median, 90th and 99th
  percentile of the inbox delay, which the maximum alone overstates when a
  few messages arrive very late;
* ``origin_share_by_sender``: for each origin key, each registry's exact
  truncated share of its mentions, to compare registries of different size.

All are per-key partial aggregations (the quantiles through Spark's
fixed-size quantile summaries, merged across tasks); the only joins are between
aggregated per-file rows and the (size-checked) file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.operators import aggregates as A
from polytally.operators.joins import join_bounded
from polytally.plans import breakdowns as B
from polytally.plans import inbox as IN
from polytally.sources.register import inbox_lines, name_files, name_lines, visible_files

# A line or message is late when it arrives more than an hour after its
# file's delivery or its sending time (in microseconds, exact integers).
LATE_AFTER_US = 3_600_000_000

# Delay quantiles reported per registry, and the accuracy of Spark's
# percentile_approx: a returned value's rank is within messages / accuracy of
# the exact rank.
DELAY_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def _micros_between(later: str, earlier: str) -> F.Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, sender, lines, late_lines, max_delay_us`` for every read file with lines.

    The file table (delivery time, sender) is broadcast to the lines behind a
    size check; the aggregation per file is partial, so a hot file costs one
    row per task."""
    files = visible_files(name_files(spark, tables_dir)).select("file_id", "sender", "delivered_at")
    delays = name_lines(spark, tables_dir).select("file_id", "received_at")
    joined = join_bounded(delays, files, "file_id")
    delay = _micros_between("received_at", "delivered_at")
    stats = joined.groupBy("file_id", "sender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > LATE_AFTER_US, F.lit(1))).alias("late_lines"),
        F.max(delay).alias("max_delay_us"),
    )
    return A.sort_by_key(stats, "file_id")


def inbox_delay_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sender, messages, late_messages, max_delay_us`` over distinct inbox messages."""
    messages = IN.dedupe_messages(inbox_lines(spark, tables_dir).select("msg_id", "sender", "sent_at", "received_at"))
    delay = _micros_between("received_at", "sent_at")
    stats = messages.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > LATE_AFTER_US, F.lit(1))).alias("late_messages"),
        F.max(delay).alias("max_delay_us"),
    )
    return A.sort_by_key(stats, "sender")


def inbox_delay_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``sender, messages, p50_delay_us, p90_delay_us, p99_delay_us`` over distinct inbox messages.

    Each copy of a resent message is counted once (copies repeat the sending
    and receiving times). Values are delays in microseconds that occur in the
    data, at ranks within ``messages / accuracy`` of the exact quantiles.
    """
    messages = IN.dedupe_messages(inbox_lines(spark, tables_dir).select("msg_id", "sender", "sent_at", "received_at"))
    delay = _micros_between("received_at", "sent_at")
    stats = messages.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(delay, list(DELAY_QUANTILES), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}_delay_us" for q in DELAY_QUANTILES]
    return A.sort_by_key(
        stats.select("sender", "messages", *[F.get("_q", i).alias(n) for i, n in enumerate(names)]),
        "sender",
    )


def origin_share_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, sender, n, pct``: each registry's exact truncated share of an origin's mentions."""
    per_sender = B.origin_counts_per_sender(spark, tables_dir)
    return A.sort_by_key(A.percent_within(per_sender, "origin").select("origin", "sender", "n", "pct"), "origin", "sender")


# ------------------------------------------------------------ reference SQL

LATE_LINES_PER_FILE_SQL = """
WITH vf AS (SELECT * FROM name_files
            WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
                       OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))),
d AS (SELECT l.file_id, f.sender,
             epoch_us(l.received_at) - epoch_us(f.delivered_at) AS delay
      FROM name_lines l JOIN vf f ON l.file_id = f.file_id)
SELECT file_id, sender, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late_lines, max(delay) AS max_delay_us
FROM d GROUP BY 1, 2 ORDER BY 1
"""

INBOX_DELAY_BY_SENDER_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, sender, sent_at, received_at FROM inbox_lines),
d AS (SELECT sender, epoch_us(received_at) - epoch_us(sent_at) AS delay FROM m)
SELECT sender, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late_messages, max(delay) AS max_delay_us
FROM d GROUP BY 1 ORDER BY 1
"""

ORIGIN_SHARE_BY_SENDER_SQL = B.MENTION_ROWS_SQL + """
, c AS (SELECT nf.sender, k.origin, count(*)::BIGINT AS n
        FROM k JOIN name_files nf ON k.file_id = nf.file_id GROUP BY 1, 2)
SELECT origin, sender, n, (n * 100 // sum(n) OVER (PARTITION BY origin))::INT AS pct
FROM c ORDER BY 1, 2
"""
