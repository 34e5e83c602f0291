"""Delimited text files in and ``key<TAB>value`` text files out.

Reading uses Spark's line-oriented text source, which behaves like a Hadoop
text input: LF, CR and CRLF end a line, a UTF-8 byte-order mark at the start
of a file is skipped, compressed files are recognised by their extension and
files whose names start with ``_`` or ``.`` are ignored. ``spark.read.csv`` is
not used on purpose: it honours quotes and drops blank lines.

Writing never quotes or escapes: an empty key gives a line that starts with
the tab, and ``"`` or ``,`` stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the files at ``path`` (a file, folder or glob): ``value string``.

    Bytes that are not valid UTF-8 become U+FFFD. ``value`` comes from a
    one-element generator so that filters on fields parsed from it are not
    pushed into the scan with the whole parse copied into them.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return raw.select(F.explode(F.array(F.make_valid_utf8("value"))).alias("value"))


def key_value_lines(df: DataFrame, key: str, value: str) -> Column:
    """The ``key<TAB>value`` text of each row; a null reads as empty text."""
    return F.concat(
        F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit("\t"),
        F.coalesce(F.col(value).cast("string"), F.lit("")),
    ).alias("value")


def write_key_values(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    single_file: bool = True,
) -> None:
    """Write ``key<TAB>value`` lines in ascending key order to a new folder.

    Strings order by their UTF-8 bytes and numbers by value. With
    ``single_file`` the (already aggregated) rows go to one task and one file;
    use ``single_file=False`` for results with very many keys, which gives
    range-partitioned files whose names follow the key order. An existing
    ``path`` is refused.
    """
    if single_file:
        ordered = df.select(key, value).repartition(1).sortWithinPartitions(key)
    else:
        ordered = df.select(key, value).orderBy(key)
    ordered.select(key_value_lines(ordered, key, value)).write.mode("errorifexists").text(path)


def read_key_values(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Read ``key<TAB>value`` lines written by :func:`write_key_values`."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(
        F.get(parts, 0).cast(key_type).alias("key"), F.get(parts, 1).cast("long").alias("value")
    )
