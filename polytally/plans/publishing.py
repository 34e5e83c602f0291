"""Registers for others to use: the published one, agreed on by all feeds, and a text export.

``inbox_changes`` shows beforehand what the messages would change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.functions.vectorized import plain_number
from polytally.operators.joins import join_bounded
from polytally.plans import inbox as IN
from polytally.plans import names as N
from polytally.plans import records as RC
from polytally.plans import sql as S
from polytally.plans.history import with_last_known
from polytally.session import work_dir
from polytally.sources.register import inbox_lines, name_files, name_records, register_lines
from polytally.sources.stored import written

# ------------------------------------------------------------------ published register


def agreed_entries(entries: DataFrame) -> DataFrame:
    """``name, sources, genders, origins`` that most sources agree on (see :func:`published_register`).

    ``entries`` has ``name``, ``source`` and raw lists. Votes are counted per
    ``(name, source, element)`` first, so a name or source that holds much of the
    input reaches no task as a whole."""

    def marked(mark: str, lists: str) -> Column:
        return F.transform(T.clean_elements(lists), lambda e: F.concat(F.lit(mark), e))

    # The empty mark stands for the entry itself.
    marks = F.concat(F.array(F.lit("")), marked("g", "genders"), marked("o", "origins"))
    votes = entries.select("name", "source", F.explode(marks).alias("mark")).groupBy("name", "source", "mark").agg(F.count(F.lit(1)).alias("n"))

    def of_itself(count: str, *group: str) -> Column:
        return F.max(F.when(F.col("mark") == "", F.col(count))).over(Window.partitionBy(*group))

    backed = votes.withColumn("entries", of_itself("n", "name", "source")).where(2 * F.col("n") > F.col("entries"))
    backers = backed.groupBy("name", "mark").agg(F.count(F.lit(1)).alias("backers"))
    agreed = backers.withColumn("sources", of_itself("backers", "name")).where(2 * F.col("backers") > F.col("sources"))

    def listed(mark: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("mark").startswith(mark), F.col("mark").substr(F.lit(2), F.length("mark")))))

    return agreed.groupBy("name").agg(F.max("sources").alias("sources"), listed("g").alias("genders"), listed("o").alias("origins"))


def published_register(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """``name, sources, genders, origins``: one entry per clean first name from lines, messages and records.

    A source (registry or kind of record) backs an element if more than half of its
    entries for the name list it; an element is published if more than half of the
    name's sources back it. The register is stored in a new folder, by default in the
    session's checkpoint folder; unusable messages go to the inbox quarantine."""
    IN.inbox_quarantine(spark, tables_dir)
    senders = name_files(spark, tables_dir).select("file_id", F.col("sender").alias("source"))
    lines = join_bounded(N.line_entries(register_lines(spark, tables_dir, ("file_id",)), ("file_id",)), senders, "file_id")
    inbox = inbox_lines(spark, tables_dir).select("msg_id", F.col("sender").alias("source"), "value")
    usable = IN.dedupe_messages(inbox.where(IN.message_status("value") == "ok"))
    records = N.record_entries(name_records(spark, tables_dir), ("source",))
    entries = lines.drop("file_id").unionByName(N.line_entries(usable, ("source",))).unionByName(records)
    return written(agreed_entries(entries), output_path or work_dir(spark, "published-register"))


# ------------------------------------------------------------------ review of messages


def changes_by_messages(messages: DataFrame, records: DataFrame) -> DataFrame:
    """What each of ``messages`` (usable lines) changes in ``records`` (see :func:`inbox_changes`)."""
    fields = T.leading_fields("value", ";", 3)
    told = messages.select(
        T.clean_text(F.get(fields, 0)).alias("name"),
        F.col("sent_at").alias("at"),
        "msg_id",
        F.lit(None).cast("long").alias("record_id"),
        *[T.clean_elements(F.split(F.get(fields, i), ",")).alias(c) for i, c in ((1, "genders"), (2, "origins"))],
    )
    held = records.where(F.col("name").isNotNull()).select(
        T.clean_text("name").alias("name"),
        F.col("updated_at").alias("at"),
        F.lit(None).cast("long").alias("msg_id"),
        "record_id",
        *[T.clean_elements(c).alias(c) for c in ("genders", "origins")],
    )
    record = F.when(F.col("msg_id").isNull(), F.struct("record_id", "genders", "origins"))
    rows = told.unionByName(held).withColumn("record", record).withColumn("is_message", F.col("msg_id").isNotNull())
    known = with_last_known(rows, "name", "at", ["is_message", "record_id"], "record", "old").where("is_message")

    def beyond(these: str, those: str) -> Column:
        return F.sort_array(F.array_except(F.coalesce(these, F.array().cast("array<string>")), F.coalesce(those, F.array().cast("array<string>"))))

    return known.select(
        "msg_id",
        "old.record_id",
        beyond("genders", "old.genders").alias("new_genders"),
        beyond("origins", "old.origins").alias("new_origins"),
        beyond("old.genders", "genders").alias("lost_genders"),
        beyond("old.origins", "origins").alias("lost_origins"),
    )


def inbox_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable message, the clean genders and origins that it adds to or drops from its name's record.

    The record is the latest one of the clean name that is not newer than the
    message; earlier messages don't change it. ``record_id`` is null without one."""
    inbox = inbox_lines(spark, tables_dir).select("msg_id", "sent_at", "value")
    usable = IN.dedupe_messages(inbox.where(IN.message_status("value") == "ok"))
    return changes_by_messages(usable, name_records(spark, tables_dir))


# ------------------------------------------------------------------ text export


def exported_lines(entries: DataFrame) -> DataFrame:
    """``entries`` with ``value``, their register line; null if no line can hold the entry."""

    def field(lists: str) -> Column:
        return F.array_join(F.filter(F.coalesce(lists, F.array().cast("array<string>")), lambda e: e.isNotNull() & (e != "")), ",")

    def breaks(lists: str) -> Column:
        return F.coalesce(F.exists(lists, lambda e: F.coalesce(e, F.lit("")).rlike("[;,\r\n]")), F.lit(False))

    number = entries.withColumn("_number", plain_number("frequency"))
    unfit = (
        F.col("name").rlike("[;\r\n]")
        | breaks("genders")
        | breaks("origins")
        | (F.col("frequency").isNotNull() & F.col("_number").isNull())
        | ((field("origins") == "") & F.col("frequency").isNull())
    )
    line = F.concat_ws(";", "name", field("genders"), field("origins"), "_number")
    return number.withColumn("value", F.when(~unfit, line)).drop("_number")


def register_text_export(spark: SparkSession, tables_dir: str, output_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """``record_id, value``: the current typed register as ``name;genders;origins;frequency`` lines.

    The lines are written as text, which every register job reads. Entries that no
    line can hold (separators or line breaks in a value, a frequency that is not
    finite, neither origins nor frequency) are stored apart. Both go to new folders,
    by default in the session's checkpoint folder."""
    current = exported_lines(RC.latest_records(name_records(spark, tables_dir)))
    stored = written(current, work_dir(spark, "register-lines"))
    lines = stored.where(F.col("value").isNotNull()).select("record_id", "value")
    lines.select("value").write.text(output_path or work_dir(spark, "register-text"))
    written(stored.where(F.col("value").isNull()).drop("value"), quarantine_path or work_dir(spark, "unfit-records"))
    return lines


# ------------------------------------------------------------ reference SQL


def _clean_set(lists: str) -> str:
    clean = f"list_transform(coalesce({lists}, []), lambda x: {S.clean_text('coalesce(x, chr(32))')})"
    return f"list_sort(list_distinct(list_filter({clean}, lambda x: x NOT IN ('', '?'))))"


_MESSAGES = IN.MESSAGES_CTE + f"""
, us AS (SELECT msg_id, sender, sent_at, {S.clean_text("string_split(rtrim(value, ';'), ';')[1]")} AS name,
                string_split(string_split(rtrim(value, ';'), ';')[2], ',') AS g, string_split(f2, ',') AS o FROM st WHERE status = 'ok')
"""

PUBLISHED_REGISTER_SQL = "WITH " + S.VISIBLE_LINES_CTE + "," + _MESSAGES + f"""
, e AS (SELECT row_number() OVER () AS id, * FROM (
          SELECT {S.clean_text('f[1]')} AS name, sender AS source, string_split(f[2], ',') AS g, string_split(f[3], ',') AS o
          FROM fields JOIN name_files USING (file_id)
          UNION ALL SELECT name, sender, g, o FROM us
          UNION ALL SELECT {S.clean_text('name')}, source, genders, origins FROM name_records WHERE name IS NOT NULL) WHERE name <> ''),
t AS (SELECT name, source, count(*) AS entries FROM e GROUP BY 1, 2),
s AS (SELECT name, count(*) AS sources FROM t GROUP BY 1),
m AS (SELECT name, source, 'g' AS kind, unnest({_clean_set('g')}) AS x FROM e
      UNION ALL SELECT name, source, 'o', unnest({_clean_set('o')}) FROM e),
b AS (SELECT name, source, kind, x FROM m JOIN t USING (name, source) GROUP BY ALL HAVING 2 * count(*) > any_value(entries)),
a AS (SELECT name, kind, x FROM b JOIN s USING (name) GROUP BY ALL HAVING 2 * count(*) > any_value(sources))
SELECT name, any_value(sources)::BIGINT AS sources,
       coalesce(list(x ORDER BY x) FILTER (WHERE kind = 'g'), []) AS genders,
       coalesce(list(x ORDER BY x) FILTER (WHERE kind = 'o'), []) AS origins
FROM s LEFT JOIN a USING (name) GROUP BY name ORDER BY name
"""

INBOX_CHANGES_SQL = "WITH " + _MESSAGES + f"""
, r AS (SELECT record_id, {S.clean_text('name')} AS name, updated_at, {_clean_set('genders')} AS g, {_clean_set('origins')} AS o
        FROM name_records WHERE name IS NOT NULL),
j AS (SELECT us.msg_id, arg_max(r, (r.updated_at, r.record_id)) AS r FROM us LEFT JOIN r ON us.name = r.name AND r.updated_at <= us.sent_at GROUP BY 1),
p AS (SELECT msg_id, r.record_id AS record_id, {_clean_set('us.g')} AS g, {_clean_set('us.o')} AS o,
             coalesce(r.g, []) AS rg, coalesce(r.o, []) AS ro FROM us JOIN j USING (msg_id))
SELECT msg_id, record_id, list_filter(g, lambda x: NOT list_contains(rg, x)) AS new_genders,
       list_filter(o, lambda x: NOT list_contains(ro, x)) AS new_origins,
       list_filter(rg, lambda x: NOT list_contains(g, x)) AS lost_genders,
       list_filter(ro, lambda x: NOT list_contains(o, x)) AS lost_origins
FROM p ORDER BY msg_id
"""
