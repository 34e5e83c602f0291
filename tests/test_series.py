"""Neighbours found day by day against plain windows over whole keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from polytally.plans.history import with_last_known, with_neighbour


@pytest.fixture(scope="module")
def series(spark):
    pick = random.Random(4)
    start = dt.datetime(2024, 2, 27)
    rows = []
    for key in ("a", "b", "c"):
        hours = pick.sample(range(600), 80 if key == "a" else 5)
        rows += [(key, start + dt.timedelta(hours=h, microseconds=pick.randrange(9)), n, pick.choice([None, "x", "y"])) for n, h in enumerate(hours)]
    return spark.createDataFrame(rows, "key string, at timestamp, n int, value string")


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_equal_a_window_over_the_key(series, ahead):
    got = with_neighbour(series, "key", "at", F.struct("value"), "near", ahead)
    step = F.lead if ahead else F.lag
    want = series.withColumn("near", step(F.struct("value")).over(Window.partitionBy("key").orderBy("at")))
    assert sorted(rows_of(got.select(want.columns)), key=repr) == sorted(rows_of(want), key=repr)


def test_last_known_values_equal_a_window_over_the_key(series):
    tied = series.unionByName(series.withColumn("n", F.col("n") + 1000).withColumn("value", F.lit("z")).where("n % 7 = 0"))
    got = with_last_known(tied, "key", "at", ["n"], "value", "known")
    want = tied.withColumn("known", F.last("value", ignorenulls=True).over(Window.partitionBy("key").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(rows_of(got.select(want.columns)), key=repr) == sorted(rows_of(want), key=repr)
