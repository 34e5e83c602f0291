"""DataFrame operators for list-valued text fields.

Each operator is a plain function ``DataFrame -> DataFrame`` (chain them with
``DataFrame.transform``). All of them are built from Spark expressions, so a
chain of them compiles into one code-generated stage with no Python in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytally.functions import text as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


BAD = "_bad"


def fail_if_flagged(df: DataFrame, message: str, flag: str = BAD) -> DataFrame:
    """Drop the ``flag`` column, failing the job on any row where it is true.

    The check is a filter with a non-deterministic condition. The optimizer
    neither prunes such a filter (a bare ``count()`` evaluates it too) nor moves
    it or later filters past each other, so it sees exactly the rows that reach
    this point: none of a hidden file, and all that a caller filters out later.
    """
    always = F.monotonically_increasing_id() >= 0
    return df.where(F.when(F.col(flag), F.raise_error(F.lit(message))).otherwise(always)).drop(flag)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, evaluated where it is written.

    A plain ``where`` on a parsed column is pushed below the projection that
    parses it, so the parse runs once in the filter and again in the
    projection. Exploding a zero-or-one-element array keeps the test above the
    parse; Spark still pipelines it in the same code-generated stage.
    """
    one = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(one).alias("_kept")).drop("_kept")


def to_records(
    df: DataFrame,
    fields: dict[str, int],
    sep: str = ";",
    value: str = "value",
    keep: tuple[str, ...] = (),
    flag: str = BAD,
) -> DataFrame:
    """Turn a table of lines into named string columns plus a ``flag`` column.

    ``fields`` maps a column name to a 0-based field position. ``flag`` is true
    for a row that lacks any requested field (after dropping trailing empty
    fields) or whose line is null; its fields are then null. Jobs turn flagged
    rows into a failure with :func:`fail_if_flagged`. There is no header,
    quoting or escaping, and extra fields are ignored.
    """
    need = max(fields.values()) + 1
    trimmed = df.select(
        *keep, F.col(value).alias("_line"), T.drop_trailing_separators(value, sep).alias("_kept")
    )
    line, kept = F.col("_line"), F.col("_kept")
    no_fields = (kept == "") & (line != "")
    n_fields = F.length(kept) - F.length(F.replace(kept, F.lit(sep), F.lit(""))) + 1
    with_parts = trimmed.select(
        *keep,
        F.when(no_fields, F.array().cast("array<string>"))
        .otherwise(F.split(kept, re.escape(sep), need + 1))
        .alias("_parts"),
        F.coalesce(F.when(no_fields, F.lit(0)).otherwise(n_fields) < need, F.lit(True)).alias(flag),
    )
    return with_parts.select(
        *keep,
        *[F.when(~F.col(flag), F.get("_parts", pos)).alias(name) for name, pos in fields.items()],
        flag,
    )


def split_values(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a delimited string column with its array of values.

    Trailing empty values are dropped: ``"x,"`` gives ``["x"]``, ``","`` gives
    ``[]`` and ``""`` gives ``[""]``. A null reads as ``""``.
    """
    return df.withColumn(out or col, T.split_keep_leading(F.coalesce(F.col(col), F.lit("")), sep))


def explode_values(df: DataFrame, col: str, out: str, pos: str | None = None) -> DataFrame:
    """One row per array element, repeats included; an empty array gives no row.

    A null array reads as ``[""]``. With ``pos`` the 0-based position is kept.
    """
    arr = F.coalesce(F.col(col), F.array(F.lit("")))
    others = [c for c in df.columns if c != col]
    if pos:
        return df.select(*others, F.posexplode(arr).alias(pos, out))
    return df.select(*others, F.explode(arr).alias(out))


def normalize_values(df: DataFrame, col: str, missing: str = "?", out: str | None = None) -> DataFrame:
    """Clean a category column: an exactly empty value becomes ``missing``, any
    other loses characters U+0000 to U+0020 at both ends (empty test first)."""
    return df.withColumn(out or col, T.clean_key(col, missing))


def value_count(arr: Column | str) -> Column:
    """Number of values of a split list, 0 when its first value is empty.

    Null for a list with no first value (a field made only of separators),
    which the register jobs treat as malformed. A null list reads as ``[""]``.
    """
    a = F.coalesce(_col(arr), F.array(F.lit("")))
    return (
        F.when(F.size(a) == 0, F.lit(None))
        .when(F.coalesce(F.get(a, 0), F.lit("")) == "", F.lit(0))
        .otherwise(F.size(a))
        .cast("int")
    )


def with_value_count(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add each row's number of values (see :func:`value_count`)."""
    return df.withColumn(out, value_count(col))


def keep_single_valued(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose list has exactly one value (a null list counts as ``[""]``)."""
    return keep_where(df, F.size(F.coalesce(F.col(col), F.array(F.lit("")))) == 1)


def label_by_prefix(
    df: DataFrame, col: Column | str, out: str, prefix: str, match: str, other: str
) -> DataFrame:
    """Add ``out``: ``match`` when ``col`` starts with ``prefix`` (case-sensitive,
    untrimmed), else ``other``. ``col`` may be an expression."""
    return df.withColumn(out, T.label_by_prefix(col, prefix, match, other))
