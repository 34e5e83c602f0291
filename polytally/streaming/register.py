"""The current register kept up to date from the inbox read as a stream.

The state holds the newest entry of every first name. A late or resent message
never replaces a newer entry, so neither the order of arrival nor a restart
changes the result. See :mod:`polytally.streaming.tables` for how it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.plans import inbox as IN
from polytally.plans import lines as L
from polytally.plans import records as RC
from polytally.plans import sql as S
from polytally.session import work_dir
from polytally.sources.register import name_records
from polytally.streaming import inbox as SI
from polytally.streaming import tables as ST

ENTRY = "struct<updated_at: timestamp, msg_id: long, genders: array<string>, origins: array<string>, frequency: double>"
SCHEMA = f"refused {SI.REFUSED}, name string, entry {ENTRY}"


def _newest(entry: str = "entry") -> Column:
    """The entry with the latest time; on a tie a message (greatest ``msg_id``) beats a
    register entry, which has none."""
    return F.max_by(entry, F.struct(f"{entry}.updated_at", f"{entry}.msg_id")).alias("entry")


def newest_entries(messages: DataFrame) -> DataFrame:
    """``refused, name, entry``: the newest usable message per name, and each unusable message."""
    split = messages.select("msg_id", "sent_at", SI.refused().alias("refused"), T.leading_fields("value", ";", 4).alias("fields"))
    number = F.get("fields", 3)
    parsed = split.select(
        "refused",
        F.get("fields", 0).alias("name"),
        F.col("sent_at").alias("updated_at"),
        "msg_id",
        L.origins_list(F.get("fields", 1)).alias("genders"),
        L.origins_list(F.get("fields", 2)).alias("origins"),
        F.when(number.rlike(r"^[0-9]+([.,][0-9]+)?\z"), F.regexp_replace(number, ",", ".").cast("double")).alias("frequency"),
    )
    usable = F.col("refused").isNull()
    entry = F.struct("updated_at", "msg_id", "genders", "origins", "frequency")
    rows = parsed.select("refused", F.when(usable, F.col("name")).alias("name"), F.when(usable, entry).alias("entry"))
    return rows.groupBy("refused", "name").agg(_newest())


def start_register(records: DataFrame, folder: str) -> None:
    """Adds the entries that the register holds before any message."""
    entry = F.struct("updated_at", F.lit(None).cast("long").alias("msg_id"), "genders", "origins", "frequency")
    refused = F.lit(None).cast(SI.REFUSED).alias("refused")
    ST.add_changes(RC.latest_records(records).select(refused, "name", entry.alias("entry")), folder)


def update_register(spark: SparkSession, source: str, records: DataFrame, folder: str, files_per_batch: int = ST.FILES_PER_BATCH) -> None:
    """Brings the register in ``folder`` up to date with all inbox files at ``source``.

    The first call starts it from ``records``; later ones read new files only."""
    if not ST.has_started(spark, folder):
        start_register(records, folder)
    ST.follow(newest_entries(ST.file_stream(spark, source, SI.INBOX_SCHEMA, files_per_batch)), folder)


def current_register(spark: SparkSession, folder: str) -> DataFrame:
    """``name, genders, origins, frequency, updated_at, msg_id``: the newest entry of each name."""
    rows = ST.changes(spark, folder, SCHEMA).where(F.col("refused").isNull())
    newest = rows.groupBy("name").agg(_newest())
    return newest.select("name", *[f"entry.{c}" for c in ("genders", "origins", "frequency", "updated_at", "msg_id")])


def streaming_register_update(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The typed register's current entries, updated by all usable inbox messages.

    Entries are replaced whole, nulls included. ``msg_id`` is null for an entry of
    the typed register. Unusable messages are kept aside
    (:func:`polytally.streaming.inbox.quarantined`)."""
    folder = folder or work_dir(spark, "streaming-register")
    update_register(spark, SI.inbox_source(tables_dir), name_records(spark, tables_dir), folder)
    return current_register(spark, folder)


# ------------------------------------------------------------ reference SQL

STREAMING_REGISTER_UPDATE_SQL = "WITH " + IN.MESSAGES_CTE + f"""
, f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS f FROM st WHERE status = 'ok'),
e AS (SELECT f[1] AS name, {S.split_list('f[2]')} AS genders, {S.split_list('f[3]')} AS origins,
             CASE WHEN regexp_full_match(f[4], '[0-9]+([.,][0-9]+)?') THEN replace(f[4], ',', '.')::DOUBLE END AS frequency,
             sent_at AS updated_at, msg_id, 0 AS record_id FROM f
      UNION ALL
      SELECT name, genders, origins, frequency, updated_at, NULL, record_id FROM name_records WHERE name IS NOT NULL)
SELECT name, genders, origins, frequency, updated_at, msg_id FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, msg_id DESC NULLS LAST, record_id DESC) AS nr FROM e)
WHERE nr = 1 ORDER BY name
"""
