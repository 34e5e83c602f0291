"""Register entries per first name, merged from many lines or records.

A name is the clean text of field 0: no Unicode white space at both ends, lower
case, accents kept. Lines with an empty name are left out. Genders and origins are
clean in the same way, each element on its own; empty ones and ``?`` say nothing.

Entries are first counted per ``(name, element)``, partially in every task, so a
name that a large share of all lines carries reaches its task as one row per
distinct element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import values as V
from polytally.operators.joins import join_spread
from polytally.plans import lines as L
from polytally.plans import sql as S
from polytally.session import work_dir
from polytally.sources.register import name_records, register_lines
from polytally.sources.stored import written


def _listed(lists: str) -> Column:
    """A list column with ``[]`` for null."""
    return F.coalesce(lists, F.array().cast("array<string>"))


def line_entries(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, clean ``name`` and the raw ``genders`` and ``origins`` elements of each line with a name.

    Fails on a line with fewer than three fields."""
    recs = V.to_records(lines, {"name": L.NAME, "genders": L.GENDERS, "origins": L.ORIGINS}, keep=keep)
    checked = V.fail_if_flagged(recs, L.SHORT_FOR_ORIGINS)
    entries = checked.select(
        *keep, T.clean_text("name").alias("name"), L.origins_list("genders").alias("genders"), L.origins_list("origins").alias("origins")
    )
    return entries.where(F.col("name") != "")


def record_entries(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same columns of typed records; a null list has no elements."""
    entries = records.select(
        *keep, T.clean_text("name").alias("name"), _listed("genders").alias("genders"), _listed("origins").alias("origins")
    )
    return entries.where(F.col("name") != "")


def merged_entries(entries: DataFrame) -> DataFrame:
    """``name``, ``lines`` (its entries), ``genders`` and ``origins``: all that any entry lists.

    Both lists are sorted by UTF-8 bytes and ``[]`` when nothing remains.
    """
    # One row for the entry itself, then one for each of its elements.
    elements = F.concat(F.array(F.lit("")), "genders", "origins")
    rows = entries.select("name", F.size("genders").alias("_n"), F.posexplode(elements).alias("_pos", "_element"))
    kind = F.when(F.col("_pos") == 0, 0).when(F.col("_pos") <= F.col("_n"), 1).otherwise(2)
    counts = rows.groupBy("name", kind.alias("_kind"), T.clean_text("_element").alias("_element")).agg(F.count(F.lit(1)).alias("_n"))

    def listed(kind: int) -> Column:
        says_something = (F.col("_kind") == kind) & ~F.col("_element").isin("", "?")
        return F.sort_array(F.collect_list(F.when(says_something, F.col("_element"))))

    return counts.groupBy("name").agg(
        F.sum(F.when(F.col("_kind") == 0, F.col("_n"))).alias("lines"), listed(1).alias("genders"), listed(2).alias("origins")
    )


def merged_register(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """``name, lines, genders, origins``: all visible lines merged into one entry per name.

    Delivering a file again changes only ``lines``. The table is stored in a new
    folder, by default in the session's checkpoint folder."""
    merged = merged_entries(line_entries(register_lines(spark, tables_dir, ())))
    return written(merged, output_path or work_dir(spark, "merged-register"))


# ------------------------------------------------------------------ comparison


def reconciled(lines_side: DataFrame, records_side: DataFrame) -> DataFrame:
    """Compares two tables of ``name`` and ``origins`` (see :func:`register_reconciliation`)."""
    left = lines_side.select("name", F.col("origins").alias("_lines"))
    right = records_side.select("name", F.col("origins").alias("_records"))
    both = left.join(right, "name", "full")
    status = (
        F.when(F.col("_records").isNull(), "lines_only")
        .when(F.col("_lines").isNull(), "records_only")
        .when(F.col("_lines") == F.col("_records"), "same")
        .otherwise("different")
    )
    ours, theirs = _listed("_lines"), _listed("_records")
    return both.select(
        "name",
        status.alias("status"),
        F.array_except(ours, theirs).alias("missing_in_records"),
        F.array_except(theirs, ours).alias("missing_in_lines"),
    )


def register_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, status, missing_in_records, missing_in_lines``: delivered lines against the typed register.

    ``status`` tells whether one side lacks the name (``lines_only``,
    ``records_only``) or both list the ``same`` or ``different`` origins."""
    lines = merged_entries(line_entries(register_lines(spark, tables_dir, ())))
    records = merged_entries(record_entries(name_records(spark, tables_dir)))
    return reconciled(lines, records)


# ------------------------------------------------------------------ rankings


def top_names_of(entries: DataFrame, k: int = 10) -> DataFrame:
    """``origin, rank, name, n``: the ``k`` names with most entries of each origin key.

    Counts are ranked in every task before the shuffle by origin, so an origin
    that most names list sends ``k`` rows per task."""
    keys = F.array_distinct(F.transform("origins", lambda e: T.fold_key(e)))
    mentions = entries.select("name", F.explode(keys).alias("origin"))
    counts = mentions.groupBy("origin", "name").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("origin").orderBy(F.desc("n"), "name")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("origin", "rank", "name", "n")


def top_names_by_origin(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most delivered first names of every origin; ties go by the name's bytes."""
    return top_names_of(line_entries(register_lines(spark, tables_dir, ())), k)


# ------------------------------------------------------------------ spelling


def one_edit_apart(names: DataFrame, rows_per_part: int = 10_000) -> DataFrame:
    """``name_a, name_b, lines_a, lines_b``: pairs of names that differ by one code point.

    ``names`` has distinct ``name`` values with their ``lines``; it is read several
    times. Each name leaves out one character at a time. Two names that leave the
    same rest at the same place differ by a replacement there; a name that equals
    another's rest lacks one character. So only similar names meet, and a rest
    that very many names share is dealt to several tasks.
    """
    places = names.select("name", "lines", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    before = F.col("name").substr(F.lit(1), F.col("at") - 1)
    after = F.col("name").substr(F.col("at") + 1, F.length("name"))
    gaps = places.select("name", "lines", "at", before.alias("before"), after.alias("after"))

    # A hash finds the partners, the texts themselves decide.
    keyed = gaps.withColumn("key", F.xxhash64("before", "at", "after"))
    left, right = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in gaps.columns]) for side in "ab")
    replaced = join_spread(left, right, "key", rows_per_part).where(
        "name_a < name_b AND at_a = at_b AND before_a = before_b AND after_a = after_b"
    )

    # In a run of equal characters it does not matter which one goes: take the first.
    first_of_run = (F.col("at") == 1) | (F.col("name").substr(F.col("at") - 1, F.lit(1)) != F.col("name").substr(F.col("at"), F.lit(1)))
    rests = gaps.where(first_of_run).select(F.concat("before", "after").alias("rest"), F.col("name").alias("longer"), F.col("lines").alias("lines_longer"))
    shorter = names.select(F.col("name").alias("rest"), F.col("lines").alias("lines_shorter"))
    inserted = join_spread(rests, shorter, "rest", rows_per_part)
    first = F.col("rest") < F.col("longer")
    ordered = inserted.select(
        F.when(first, F.col("rest")).otherwise(F.col("longer")).alias("name_a"),
        F.when(first, F.col("longer")).otherwise(F.col("rest")).alias("name_b"),
        F.when(first, F.col("lines_shorter")).otherwise(F.col("lines_longer")).alias("lines_a"),
        F.when(first, F.col("lines_longer")).otherwise(F.col("lines_shorter")).alias("lines_b"),
    )
    return replaced.select(*ordered.columns).unionByName(ordered)


def similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of delivered first names that are one typing error apart, with their lines.

    One character is inserted, deleted or replaced; swapped neighbours are two errors."""
    entries = line_entries(register_lines(spark, tables_dir, ()))
    counts = entries.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    return one_edit_apart(written(counts, work_dir(spark, "name-counts")))


# ------------------------------------------------------------ reference SQL

_CLEAN_LINES = "WITH " + S.VISIBLE_LINES_CTE + f"""
, e AS (SELECT line_id, file_id, {S.clean_text('f[1]')} AS name, {S.split_list('f[2]')} AS g, {S.split_list('f[3]')} AS o FROM fields),
n AS (SELECT * FROM e WHERE name <> '')
"""


def _clean_set(lists: str) -> str:
    """SQL for the sorted distinct clean elements of a list."""
    clean = f"list_transform({lists}, lambda x: {S.clean_text('x')})"
    return f"list_sort(list_distinct(list_filter({clean}, lambda x: x NOT IN ('', '?'))))"


_MERGED_LINES = _CLEAN_LINES + f"""
, m AS (SELECT name, count(*)::BIGINT AS lines, {_clean_set('flatten(list(g))')} AS genders,
               {_clean_set('flatten(list(o))')} AS origins FROM n GROUP BY 1)
"""

MERGED_REGISTER_SQL = _MERGED_LINES + "SELECT name, lines, genders, origins FROM m ORDER BY name"

REGISTER_RECONCILIATION_SQL = _MERGED_LINES + f"""
, r AS (SELECT {S.clean_text('name')} AS name,
               {_clean_set("flatten(list(list_transform(coalesce(origins, []), lambda x: coalesce(x, ''))))")} AS origins
        FROM name_records WHERE name IS NOT NULL GROUP BY 1 HAVING {S.clean_text('any_value(name)')} <> ''),
j AS (SELECT coalesce(m.name, r.name) AS name, m.name IS NULL AS no_line, r.name IS NULL AS no_record,
             coalesce(m.origins, []) AS a, coalesce(r.origins, []) AS b FROM m FULL JOIN r ON m.name = r.name)
SELECT name, CASE WHEN no_record THEN 'lines_only' WHEN no_line THEN 'records_only'
                  WHEN a = b THEN 'same' ELSE 'different' END AS status,
       list_filter(a, lambda x: NOT list_contains(b, x)) AS missing_in_records,
       list_filter(b, lambda x: NOT list_contains(a, x)) AS missing_in_lines
FROM j ORDER BY name
"""

TOP_NAMES_BY_ORIGIN_SQL = _CLEAN_LINES + f"""
, k AS (SELECT line_id, name, unnest(o) AS e FROM n),
d AS (SELECT DISTINCT line_id, name, CASE WHEN {S.clean_text('e')} IN ('', '?') THEN '?' ELSE {S.clean_text('e')} END AS origin FROM k),
c AS (SELECT origin, name, count(*)::BIGINT AS n FROM d GROUP BY 1, 2),
t AS (SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY n DESC, name)::INT AS rank, name, n FROM c)
SELECT * FROM t WHERE rank <= 10 ORDER BY 1, 2
"""

SIMILAR_NAMES_SQL = _CLEAN_LINES + """
, c AS MATERIALIZED (SELECT name, count(*)::BIGINT AS lines FROM n GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.lines AS lines_a, b.lines AS lines_b
FROM c a JOIN c b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE (length(a.name) = length(b.name)
       AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1)
   OR (length(a.name) < length(b.name)
       AND list_contains(list_transform(range(0, length(b.name)), lambda i: b.name[:i] || b.name[i + 2:]), a.name))
   OR (length(a.name) > length(b.name)
       AND list_contains(list_transform(range(0, length(a.name)), lambda i: a.name[:i] || a.name[i + 2:]), b.name))
ORDER BY 1, 2
"""
