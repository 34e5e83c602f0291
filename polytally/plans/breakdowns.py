"""Breakdowns and profiles of the register lines beyond the four reports.

Every job reads the visible register lines once, parses only the fields it
needs, and aggregates with partial (map-side) aggregation, so the hot origin
key and repeated names cost one partial row per task. Malformed lines are
carried as flagged rows and fail the job after aggregation (see
:mod:`polytally.plans.lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.functions.vectorized import fold_name
from polytally.operators import aggregates as A
from polytally.operators import values as V
from polytally.operators.joins import join_bounded
from polytally.plans import lines as L
from polytally.plans import sql as S
from polytally.session import work_dir
from polytally.sources.register import name_files, register_lines, visible_files
from polytally.sources.stored import written

BAD = V.BAD


def _lines(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return register_lines(spark, tables_dir, tuple(keep))


def _labelled_mentions(lines: DataFrame) -> DataFrame:
    """``origin, gender, _bad`` per origin element of each line (3 fields required)."""
    recs = V.to_records(lines, {"genders": L.GENDERS, "origins": L.ORIGINS})
    arr = F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(L.origins_list("origins"))
    exploded = recs.select(L.gender_label("genders").alias("gender"), BAD, F.explode(arr).alias("_element"))
    return exploded.select("gender", BAD, F.when(~F.col(BAD), T.clean_key("_element")).alias("origin"))


# ------------------------------------------------------------------ gender x origin


def gender_counts_by_origin_of(lines: DataFrame) -> DataFrame:
    """``origin, gender, n``: origin elements of single-gender lines per label."""
    counts = L.count_labelled(_labelled_mentions(lines), "origin", "gender", message=L.SHORT_FOR_ORIGINS)
    return A.sort_by_key(counts, "origin", "gender")


def gender_counts_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin mentions of single-gender lines, by origin and gender label."""
    return gender_counts_by_origin_of(_lines(spark, tables_dir))


def gender_percentage_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, gender, n, pct``: each label's exact truncated share within its origin."""
    counts = L.count_labelled(
        _labelled_mentions(_lines(spark, tables_dir)), "origin", "gender", message=L.SHORT_FOR_ORIGINS
    )
    return A.sort_by_key(A.percent_within(counts, "origin"), "origin", "gender")


def gender_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_genders, n``: lines per number of gender values (0 when the first is empty).

    Fails on a line with fewer than two fields or a genders field of only commas."""
    recs = V.to_records(_lines(spark, tables_dir), {"genders": L.GENDERS})
    counted = recs.select(V.value_count(T.split_keep_leading("genders", ",")).alias("n_genders"), BAD)
    flagged = counted.select("n_genders", (F.col(BAD) | F.col("n_genders").isNull()).alias(BAD))
    counts = A.count_by(flagged, BAD, "n_genders")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_OR_NO_FIRST_GENDER), "n_genders")


def origin_count_histogram_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender, n_origins, n``: the origins-per-line histogram of single-gender lines."""
    recs = V.to_records(_lines(spark, tables_dir), {"genders": L.GENDERS, "origins": L.ORIGINS})
    per_line = recs.select(
        L.gender_label("genders").alias("gender"),
        V.value_count(L.origins_list("origins")).alias("n_origins"),
        BAD,
    ).withColumn(BAD, F.col(BAD) | F.col("n_origins").isNull())
    counts = L.count_labelled(per_line, "gender", "n_origins", message=L.SHORT_OR_NO_FIRST_ORIGIN)
    return A.sort_by_key(counts, "gender", "n_origins")


# ------------------------------------------------------------------ origins


def origin_pairs(keys: F.Column) -> F.Column:
    """All unordered pairs ``struct(a, b)`` with ``a < b`` of a sorted, distinct array.

    Built with higher-order functions inside the row, so a line's pairs never
    leave its task; the number of pairs is that of the line's own keys.
    """
    n = F.size(keys)
    return F.flatten(
        F.transform(
            keys,
            lambda x, i: F.transform(
                F.slice(keys, i + 2, n - i - 1), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )


def origin_pair_counts_of(lines: DataFrame) -> DataFrame:
    """``origin_a, origin_b, n``: lines listing both keys (``?`` excluded, once per line)."""
    recs = L.origin_records(lines)
    keys = F.array_sort(F.array_distinct(F.filter(L.origin_keys("origins"), lambda k: k != "?")))
    pairs = F.when(F.col(BAD), F.array(F.struct(F.lit(None).cast("string").alias("a"),
                                                 F.lit(None).cast("string").alias("b"))))
    exploded = recs.select(BAD, F.explode(pairs.otherwise(origin_pairs(keys))).alias("p"))
    flat = exploded.select(F.col("p.a").alias("origin_a"), F.col("p.b").alias("origin_b"), BAD)
    counts = A.count_by(flat, BAD, "origin_a", "origin_b")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "origin_a", "origin_b")


def origin_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of origin keys listed together, with their number of lines."""
    return origin_pair_counts_of(_lines(spark, tables_dir))


def origin_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, origin, n``: origin mentions per delivered (visible) file."""
    mentions = L.origin_mentions_flagged(_lines(spark, tables_dir, "file_id"), ("file_id",))
    counts = A.count_by(mentions, BAD, "file_id", "origin")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "file_id", "origin")


def origin_counts_per_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sender, origin, n``: origin mentions per delivering registry.

    Counts per ``(file_id, origin)`` first, so only aggregated rows meet the
    file table (broadcast when its size check passes)."""
    mentions = L.origin_mentions_flagged(_lines(spark, tables_dir, "file_id"), ("file_id",))
    per_file = A.count_by(mentions, BAD, "file_id", "origin")
    senders = visible_files(name_files(spark, tables_dir)).select("file_id", "sender")
    with_sender = join_bounded(per_file, senders, "file_id")
    counts = with_sender.groupBy(BAD, "sender", "origin").agg(F.sum("n").cast("long").alias("n"))
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "sender", "origin")


def origin_drift_of(counts: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id, sender, mentions, drift`` of each of ``files`` from its ``file_id, origin, n`` counts.

    Keys that a file lacks add their share among the sender's other files. These
    shares sum to what the file's own keys leave over, so no file meets a key that
    it does not hold. All sums are whole numbers; one division ends them."""
    whole = "decimal(38,0)"
    per_file = counts.join(files.select("file_id", "sender"), "file_id")
    per_key = per_file.groupBy("sender", "origin").agg(F.sum("n").alias("sender_n"))
    sizes = counts.groupBy("file_id").agg(F.sum("n").alias("mentions"))
    sized = files.select("file_id", "sender").join(sizes, "file_id", "left").withColumn("mentions", F.coalesce("mentions", F.lit(0)))
    totals = sized.groupBy("sender").agg(F.sum("mentions").alias("total"))
    sized = join_bounded(sized, totals, "sender").withColumn("others", F.col("total") - F.col("mentions"))
    met = join_bounded(per_file.drop("sender"), sized, "file_id").join(per_key, ["sender", "origin"])
    own, other = F.col("n").cast(whole), (F.col("sender_n") - F.col("n")).cast(whole)
    gap = F.abs(own * F.col("others") - other * F.col("mentions")).cast(whole)
    gaps = met.groupBy("file_id").agg(F.sum(gap).alias("gap"), F.sum("sender_n").alias("covered"))
    missing = (F.col("total") - F.col("covered")).cast(whole) * F.col("mentions")
    scale = 2.0 * F.col("mentions") * F.col("others")
    drift = F.when(scale > 0, (F.col("gap") + missing).cast("double") / scale)
    return sized.join(gaps, "file_id", "left").select("file_id", "sender", "mentions", drift.alias("drift"))


def file_origin_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each visible file's mix of origins is from its sender's other files.

    ``drift`` is half the sum of the differences of all shares: 0 for equal mixes,
    1 for mixes without a common key, null when either side has no origin."""
    mentions = L.origin_mentions(_lines(spark, tables_dir, "file_id"), ("file_id",))
    counts = written(A.count_by(mentions, "file_id", "origin"), work_dir(spark, "file-origin-counts"))
    return origin_drift_of(counts, visible_files(name_files(spark, tables_dir)))


def top_origins(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, origin, n``: the ``k`` most mentioned origin keys, ties by key bytes."""
    counts = A.count_by(L.origin_mentions_flagged(_lines(spark, tables_dir)), BAD, "origin")
    checked = V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS)
    ranked = A.top_k(checked, k, [F.col("n").desc(), F.col("origin").asc()])
    return ranked.select("rank", "origin", "n")


def clean_count_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, n``: lines per case- and white-space-folded origin key, once per line."""
    recs = L.origin_records(_lines(spark, tables_dir))
    folded = F.array_distinct(F.transform(L.origins_list("origins"), lambda e: T.fold_key(e)))
    arr = F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(folded)
    exploded = recs.select(BAD, F.explode(arr).alias("origin"))
    counts = A.count_by(exploded, BAD, "origin")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "origin")


def distinct_name_pairs(lines: DataFrame) -> DataFrame:
    """``origin, name, _bad``: distinct (origin key, name as written) pairs.

    The shuffle is keyed by both columns, so a hot origin spreads over tasks."""
    recs = V.to_records(lines, {"name": L.NAME, "origins": L.ORIGINS})
    keys = F.array_distinct(L.origin_keys("origins"))
    arr = F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(keys)
    exploded = recs.select("name", BAD, F.explode(arr).alias("origin"))
    return exploded.select(BAD, "origin", "name").distinct()


def distinct_names_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, names``: distinct first names (as written) among lines giving each key."""
    pairs = distinct_name_pairs(_lines(spark, tables_dir))
    counts = A.count_by(pairs, BAD, "origin", out="names")
    return A.sort_by_key(V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS), "origin")


def shared_forms(df: DataFrame, form: str) -> DataFrame:
    """Rows of ``df`` whose ``form`` value is shared with at least one other row.

    A window over ``form``: each group holds the distinct spellings of one
    form, a handful of rows, and the expensive ``form`` column is computed once.
    """
    sharing = F.count(F.lit(1)).over(Window.partitionBy(form))
    return df.withColumn("_sharing", sharing).where(F.col("_sharing") > 1).drop("_sharing")


def origin_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``clean_origin, origin, n``: keys whose trimmed, lower-cased form is shared by another key."""
    counts = A.count_by(L.origin_mentions_flagged(_lines(spark, tables_dir)), BAD, "origin")
    checked = V.fail_if_flagged(counts, L.SHORT_FOR_ORIGINS)
    with_clean = checked.withColumn("clean_origin", F.lower(T.trim_unicode_space("origin")))
    variants = shared_forms(with_clean, "clean_origin")
    return A.sort_by_key(variants.select("clean_origin", "origin", "n"), "clean_origin", "origin")


# ------------------------------------------------------------------ names and genders


def names_with_conflicting_genders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, male_lines, female_lines`` for names whose single-gender lines carry both labels."""
    recs = V.to_records(_lines(spark, tables_dir), {"name": L.NAME, "genders": L.GENDERS})
    lab = recs.select("name", L.gender_label("genders").alias("gender"), BAD)
    per_name = lab.groupBy(BAD, "name").agg(
        F.count(F.when(F.col("gender") == "male", F.lit(1))).alias("male_lines"),
        F.count(F.when(F.col("gender") == "female", F.lit(1))).alias("female_lines"),
    )
    both = per_name.where(F.col(BAD) | ((F.col("male_lines") > 0) & (F.col("female_lines") > 0)))
    return A.sort_by_key(V.fail_if_flagged(both, L.SHORT_FOR_GENDERS), "name")


def gender_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genders, n, label``: each distinct written genders field, its lines and its label."""
    recs = V.to_records(_lines(spark, tables_dir), {"genders": L.GENDERS})
    counts = A.count_by(recs, BAD, "genders")
    checked = V.fail_if_flagged(counts, L.SHORT_FOR_GENDERS)
    return A.sort_by_key(checked.withColumn("label", L.gender_label("genders")), "genders")


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``folded_name, name, n``: spellings that fold together (case, accents, white space)."""
    lines = _lines(spark, tables_dir)
    names = lines.select(F.get(T.leading_fields("value", ";", 1), 0).alias("name")).where(
        F.col("name").isNotNull()
    )
    per_name = A.count_by(names, "name")
    folded = V.keep_where(per_name.withColumn("folded_name", fold_name("name")), F.col("folded_name") != "")
    variants = shared_forms(folded, "folded_name")
    return A.sort_by_key(variants.select("folded_name", "name", "n"), "folded_name", "name")


# ------------------------------------------------------------ reference SQL

MENTION_ROWS_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, m AS (SELECT line_id, file_id, f[1] AS name, {S.gender_label(S.split_list('f[2]'))} AS gender,
               unnest({S.split_list('f[3]')}) AS e FROM fields),
k AS (SELECT line_id, file_id, name, gender, {S.clean_key('e')} AS origin FROM m)
"""

GENDER_COUNTS_BY_ORIGIN_SQL = MENTION_ROWS_SQL + """
SELECT origin, gender, count(*)::BIGINT AS n FROM k WHERE gender IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

GENDER_PERCENTAGE_BY_ORIGIN_SQL = MENTION_ROWS_SQL + """
, c AS (SELECT origin, gender, count(*)::BIGINT AS n FROM k WHERE gender IS NOT NULL GROUP BY 1, 2)
SELECT origin, gender, n, (n * 100 // sum(n) OVER (PARTITION BY origin))::INT AS pct
FROM c ORDER BY 1, 2
"""

GENDER_VALUE_HISTOGRAM_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, g AS (SELECT {S.split_list('f[2]')} AS a FROM fields)
SELECT (CASE WHEN a[1] = '' THEN 0 ELSE len(a) END)::INT AS n_genders, count(*)::BIGINT AS n
FROM g GROUP BY 1 ORDER BY 1
"""

ORIGIN_COUNT_HISTOGRAM_BY_GENDER_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, g AS (SELECT {S.gender_label(S.split_list('f[2]'))} AS gender, {S.split_list('f[3]')} AS a
        FROM fields)
SELECT gender, (CASE WHEN a[1] = '' THEN 0 ELSE len(a) END)::INT AS n_origins, count(*)::BIGINT AS n
FROM g WHERE gender IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

ORIGIN_PAIR_COUNTS_SQL = MENTION_ROWS_SQL + """
, d AS (SELECT DISTINCT line_id, origin FROM k WHERE origin <> '?')
SELECT a.origin AS origin_a, b.origin AS origin_b, count(*)::BIGINT AS n
FROM d a JOIN d b ON a.line_id = b.line_id AND a.origin < b.origin
GROUP BY 1, 2 ORDER BY 1, 2
"""

ORIGIN_COUNTS_PER_FILE_SQL = MENTION_ROWS_SQL + """
SELECT file_id, origin, count(*)::BIGINT AS n FROM k GROUP BY 1, 2 ORDER BY 1, 2
"""

ORIGIN_COUNTS_PER_SENDER_SQL = MENTION_ROWS_SQL + """
SELECT nf.sender, k.origin, count(*)::BIGINT AS n
FROM k JOIN name_files nf ON k.file_id = nf.file_id GROUP BY 1, 2 ORDER BY 1, 2
"""

FILE_ORIGIN_DRIFT_SQL = MENTION_ROWS_SQL + """
, v AS (SELECT DISTINCT f.file_id, f.sender FROM name_files f
        WHERE NOT (starts_with(regexp_extract(f.file_path, '[^/]*$'), '_') OR starts_with(regexp_extract(f.file_path, '[^/]*$'), '.'))),
c AS (SELECT file_id, origin, count(*) AS n FROM k GROUP BY 1, 2),
fk AS (SELECT v.file_id, v.sender, o.origin, coalesce(c.n, 0) AS n
       FROM v CROSS JOIN (SELECT DISTINCT origin FROM k) o LEFT JOIN c ON c.file_id = v.file_id AND c.origin = o.origin),
sh AS (SELECT *, sum(n) OVER (PARTITION BY file_id) AS mine, sum(n) OVER (PARTITION BY sender, origin) - n AS other_n,
              sum(n) OVER (PARTITION BY sender) AS total FROM fk)
SELECT file_id, sender, max(mine)::BIGINT AS mentions,
       CASE WHEN max(mine) > 0 AND max(total - mine) > 0
            THEN sum(abs(n / greatest(mine, 1) - other_n / greatest(total - mine, 1))) / 2 END AS drift
FROM sh GROUP BY 1, 2 ORDER BY 1
"""

TOP_ORIGINS_SQL = MENTION_ROWS_SQL + """
, c AS (SELECT origin, count(*)::BIGINT AS n FROM k GROUP BY 1)
SELECT rank::INT AS rank, origin, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, origin ASC) AS rank, origin, n FROM c)
WHERE rank <= 10 ORDER BY rank
"""

DISTINCT_NAMES_PER_ORIGIN_SQL = MENTION_ROWS_SQL + """
SELECT origin, count(DISTINCT name)::BIGINT AS names FROM k GROUP BY 1 ORDER BY 1
"""

NAMES_WITH_CONFLICTING_GENDERS_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, g AS (SELECT f[1] AS name, {S.gender_label(S.split_list('f[2]'))} AS gender FROM fields),
c AS (SELECT name, count(*) FILTER (WHERE gender = 'male')::BIGINT AS male_lines,
             count(*) FILTER (WHERE gender = 'female')::BIGINT AS female_lines FROM g GROUP BY 1)
SELECT * FROM c WHERE male_lines > 0 AND female_lines > 0 ORDER BY 1
"""

GENDER_VALUE_PROFILE_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, c AS (SELECT f[2] AS genders, count(*)::BIGINT AS n FROM fields GROUP BY 1)
SELECT genders, n, {S.gender_label(S.split_list('genders'))} AS label FROM c ORDER BY 1
"""

CLEAN_COUNT_BY_ORIGIN_SQL = "WITH " + S.VISIBLE_LINES_CTE + f"""
, m AS (SELECT line_id, unnest({S.split_list('f[3]')}) AS e FROM fields),
c AS (SELECT line_id, {S.clean_text('e')} AS k FROM m),
d AS (SELECT DISTINCT line_id, CASE WHEN k = '' OR k = '?' THEN '?' ELSE k END AS origin FROM c)
SELECT origin, count(*)::BIGINT AS n FROM d GROUP BY 1 ORDER BY 1
"""

ORIGIN_LABEL_VARIANTS_SQL = MENTION_ROWS_SQL + f"""
, c AS (SELECT origin, count(*)::BIGINT AS n FROM k GROUP BY 1),
v AS (SELECT {S.clean_text('origin')} AS clean_origin, origin, n FROM c)
SELECT clean_origin, origin, n FROM v
WHERE clean_origin IN (SELECT clean_origin FROM v GROUP BY 1 HAVING count(*) > 1)
ORDER BY 1, 2
"""
