"""Splitting and key rules against a plain-Python statement of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import values as V


def split_model(s: str, sep: str) -> list[str]:
    """Split on ``sep``, then drop trailing empty strings; no separator at all gives [s]."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def key_model(e: str) -> str:
    if e == "":
        return "?"
    return e.strip("".join(chr(c) for c in range(0x21)))


def count_model(parts: list[str]) -> int | None:
    if not parts:
        return None
    return 0 if parts[0] == "" else len(parts)


FIELD = st.text(alphabet=["a", "B", ",", ";", " ", "\t", "\u00a0", "?", "\u00e9"], max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_split_count_and_keys_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select(
        "i",
        T.split_keep_leading("v", ";").alias("fields"),
        T.field_count("v", ";").alias("n"),
        T.split_keep_leading("v", ",").alias("items"),
        V.value_count(T.split_keep_leading("v", ",")).alias("count"),
        F.transform(T.split_keep_leading("v", ","), lambda e: T.clean_key(e)).alias("keys"),
    ).orderBy("i").collect()
    for row, v in zip(got, values):
        assert row.fields == split_model(v, ";")
        assert row.n == len(split_model(v, ";"))
        assert row.items == split_model(v, ",")
        assert row["count"] == count_model(split_model(v, ","))
        assert row["keys"] == [key_model(e) for e in split_model(v, ",")]
