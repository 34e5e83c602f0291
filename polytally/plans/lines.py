"""Per-line tables of the register: the building blocks of every report.

All functions take a DataFrame of lines with at least ``value`` (and the
``keep`` columns), as returned by
:func:`polytally.sources.register.register_lines` or
:func:`polytally.sources.text_files.read_lines`.

Rules shared by the reports:

* a line is split on ``;`` and trailing empty fields are dropped; a job that
  needs field ``i`` fails on a line with ``i`` fields or fewer;
* field 2 (origins) and field 1 (genders) are split on ``,`` the same way,
  so an empty field gives one empty element and a field of only commas none;
* an origin element that is exactly empty becomes ``?``; any other loses
  characters U+0000 to U+0020 at both ends (so ``" "`` is the empty key);
* a line has a gender label only when field 1 splits into exactly one
  element: ``male`` if it starts with lowercase ``m``, otherwise ``female``.

Functions ending in ``_flagged`` never raise: they carry a boolean ``_bad``
column for malformed lines, so reports can aggregate first and fail once at
the end (see :func:`polytally.operators.values.fail_if_flagged`). The other
functions are the checked per-line tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import values as V

BAD = V.BAD
NAME, GENDERS, ORIGINS = 0, 1, 2

SHORT_FOR_ORIGINS = "malformed line: fewer than 3 ';'-separated fields"
SHORT_FOR_GENDERS = "malformed line: fewer than 2 ';'-separated fields"
SHORT_OR_NO_FIRST_ORIGIN = (
    "malformed line: fewer than 3 ';'-separated fields, or an origins field made only of ','"
)
SHORT_OR_NO_FIRST_GENDER = (
    "malformed line: fewer than 2 ';'-separated fields, or a genders field made only of ','"
)


def origins_list(origins: Column | str) -> Column:
    return T.split_keep_leading(origins, ",")


def origin_keys(origins: Column | str) -> Column:
    """The cleaned origin key of every element of an origins field, in order."""
    return F.transform(origins_list(origins), lambda e: T.clean_key(e))


def gender_label(genders: Column | str) -> Column:
    """``male``/``female`` for a single-valued genders field, null otherwise."""
    g = T.split_keep_leading(F.coalesce(T._col(genders), F.lit("")), ",")
    return F.when(F.size(g) == 1, T.label_by_prefix(F.get(g, 0), "m", "male", "female"))


# ---------------------------------------------------------------- flagged


def origin_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, the raw ``origins`` field and ``_bad`` (fewer than three fields)."""
    return V.to_records(lines, {"origins": ORIGINS}, keep=keep)



def origin_mentions_flagged(
    lines: DataFrame, keep: tuple[str, ...] = (), pos: str | None = None, name: bool = False
) -> DataFrame:
    """One row per origin element: ``keep``, optional ``pos`` and ``name``,
    ``origin`` and ``_bad``. A malformed line gives one row with ``_bad`` set."""
    fields = {"origins": ORIGINS}
    if name:
        fields = {"name": NAME, **fields}
    recs = V.to_records(lines, fields, keep=keep)
    arr = F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(origins_list("origins"))
    extra = ["name"] if name else []
    if pos:
        exploded = recs.select(*keep, *extra, BAD, F.posexplode(arr).alias(pos, "_element"))
        pos_col = [F.col(pos).cast("int").alias(pos)]
    else:
        exploded = recs.select(*keep, *extra, BAD, F.explode(arr).alias("_element"))
        pos_col = []
    origin = F.when(~F.col(BAD), T.clean_key("_element"))
    return exploded.select(*keep, *pos_col, *extra, origin.alias("origin"), BAD)


def origin_count_per_line_flagged(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``n_origins`` and ``_bad`` (short line, or origins of only commas)."""
    recs = V.to_records(lines, {"origins": ORIGINS}, keep=keep)
    counted = recs.select(*keep, BAD, V.value_count(origins_list("origins")).alias("n_origins"))
    return counted.select(
        *keep, "n_origins", (F.col(BAD) | F.col("n_origins").isNull()).alias(BAD)
    )


def gender_labels_flagged(lines: DataFrame, keep: tuple[str, ...] = (), need: int = 2) -> DataFrame:
    """``keep``, ``gender`` and ``_bad`` for every line; ``gender`` is null
    unless the line is single-gender.

    Nothing is filtered here: a row filter on the label would be pushed below
    the parse by the optimizer and make it run twice. Aggregating callers
    count ``gender`` (nulls are not counted) and drop empty groups afterwards.
    ``need`` is the number of fields the calling job requires (2, or 3 when
    the job also reads the origins)."""
    fields = {"genders": GENDERS} if need <= 2 else {"genders": GENDERS, "origins": ORIGINS}
    recs = V.to_records(lines, fields, keep=keep)
    return recs.select(*keep, gender_label("genders").alias("gender"), BAD)


def line_profile_flagged(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Everything the four register reports need from a line, in one pass.

    Columns: ``keep``, ``name``, ``n_elements`` (origin elements, each one
    mention), ``n_origins``, ``gender`` (null unless single-gender) and ``_bad`` (a line
    with fewer than three fields, or an origins field of only commas).
    """
    recs = V.to_records(lines, {"name": NAME, "genders": GENDERS, "origins": ORIGINS}, keep=keep)
    prof = recs.select(
        *keep,
        "name",
        F.size(origins_list("origins")).alias("n_elements"),
        V.value_count(origins_list("origins")).alias("n_origins"),
        gender_label("genders").alias("gender"),
        BAD,
    )
    return prof.withColumn(BAD, F.col(BAD) | F.col("n_origins").isNull())


# ---------------------------------------------------------------- checked


def origin_mentions(lines: DataFrame, keep: tuple[str, ...] = (), pos: str | None = None) -> DataFrame:
    """One row per origin element: ``keep``, optional ``pos`` and ``origin``.

    Fails on a line with fewer than three fields."""
    return V.fail_if_flagged(origin_mentions_flagged(lines, keep, pos), SHORT_FOR_ORIGINS)


def origin_count_per_line(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` plus ``n_origins``; fails on short lines and origins of only commas."""
    return V.fail_if_flagged(
        origin_count_per_line_flagged(lines, keep), SHORT_OR_NO_FIRST_ORIGIN
    )


def gender_labels(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` plus ``gender`` for every single-gender line; fails on lines with fewer than 2 fields."""
    labelled = gender_labels_flagged(lines, keep)
    kept = V.keep_where(labelled, F.col(BAD) | F.col("gender").isNotNull())
    return V.fail_if_flagged(kept, SHORT_FOR_GENDERS)


def count_labelled(df: DataFrame, *keys: str, label: str = "gender", message: str = SHORT_FOR_GENDERS) -> DataFrame:
    """``keys`` and ``n``: rows with a non-null ``label`` per key; fails on flagged rows.

    Groups that hold only unlabelled rows are dropped after aggregation (a
    filter on the count, which the optimizer cannot move below the parse).
    """
    counts = df.groupBy(BAD, *keys).agg(F.count(label).alias("n"))
    kept = counts.where(F.col(BAD) | (F.col("n") > 0))
    return V.fail_if_flagged(kept, message)


def line_fields(lines: DataFrame) -> DataFrame:
    """Every line with ``n_fields`` and its first three fields (null when absent).

    Short lines are reported, not failed.
    """
    parts = lines.select(
        "line_id",
        T.field_count("value", ";").alias("n_fields"),
        T.leading_fields("value", ";", 3).alias("_parts"),
    )
    return parts.select(
        "line_id",
        "n_fields",
        F.when(F.col("n_fields") > NAME, F.get("_parts", NAME)).alias("name"),
        F.when(F.col("n_fields") > GENDERS, F.get("_parts", GENDERS)).alias("genders"),
        F.when(F.col("n_fields") > ORIGINS, F.get("_parts", ORIGINS)).alias("origins"),
    )
