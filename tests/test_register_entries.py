"""Entries per first name: merging, comparison, rankings, history and similar spellings."""

from __future__ import annotations

import datetime as dt
import io
import random
from contextlib import redirect_stdout

import pytest
from pyspark.errors import PySparkException

from conftest import duck, rows_of, same_rows, sf_dir
from test_oracle_tables import canon
from polytally.plans import breakdowns as B
from polytally.plans import history as H
from polytally.plans import names as N

CASES = [
    (N.merged_register, N.MERGED_REGISTER_SQL),
    (N.register_reconciliation, N.REGISTER_RECONCILIATION_SQL),
    (N.top_names_by_origin, N.TOP_NAMES_BY_ORIGIN_SQL),
    (N.similar_names, N.SIMILAR_NAMES_SQL),
    (H.register_history, H.REGISTER_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    got = rows_of(job(spark, sf_dir(sf)))
    assert canon(got) == canon(duck(sf_dir(sf)).execute(sql).fetchall()) and got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_matches_all_files_against_all_keys(spark, sf):
    got = sorted(rows_of(B.file_origin_drift(spark, sf_dir(sf))))
    want = sorted(duck(sf_dir(sf)).execute(B.FILE_ORIGIN_DRIFT_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(a == b or abs(a - b) < 1e-9 for (*_, a), (*_, b) in zip(got, want))


def as_lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


# ------------------------------------------------------------------ merging

LINES = ["Ada;f; English,english,?", "\u00a0ada ;m,f;french", ";f;x", "bo;;", "bo;?;a", "h;1;2;3"]  # made-up lines


def test_delivering_lines_again_changes_only_their_number(spark):
    once = sorted(rows_of(N.merged_entries(N.line_entries(as_lines(spark, LINES[:3] + LINES[4:])))))
    assert once == [("ada", 2, ["f", "m"], ["english", "french"]), ("bo", 1, [], ["a"]), ("h", 1, ["1"], ["2"])]
    twice = sorted(rows_of(N.merged_entries(N.line_entries(as_lines(spark, 2 * (LINES[:3] + LINES[4:]))))))
    assert twice == [(name, 2 * n, g, o) for name, n, g, o in once]


def test_short_lines_fail_every_use(spark):
    with pytest.raises(PySparkException, match="malformed"):
        N.merged_entries(N.line_entries(as_lines(spark, LINES))).count()


def test_all_reconciliation_states(spark):
    # made-up entries: lines on one side, typed records on the other
    lines = N.merged_entries(N.line_entries(as_lines(spark, ["ada;f;x,y", "bo;m;x", "cy;f;?", "dee;f;x", "eve;f;b,a,c"])))
    records = [("ADA", ["y", "X "]), ("cy", None), ("cy", []), ("dee", ["x", "a,b", None, "?"]), ("eve", ["d"]), ("fay", ["z"]), (None, ["x"]), (" ", ["x"])]
    typed = spark.createDataFrame([(n, None, o) for n, o in records], "name string, genders array<string>, origins array<string>")
    got = rows_of(N.reconciled(lines, N.merged_entries(N.record_entries(typed))))
    assert sorted(got) == [
        ("ada", "same", [], []),
        ("bo", "lines_only", ["x"], []),
        ("cy", "same", [], []),
        ("dee", "different", [], ["a,b"]),
        ("eve", "different", ["a", "b", "c"], ["d"]),
        ("fay", "records_only", [], ["z"]),
    ]


# ------------------------------------------------------------------ rankings


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_names_break_ties_by_bytes_and_limit_before_the_shuffle(spark):
    # made-up names: "z" comes before "\u00e9" in UTF-8
    entries = N.line_entries(as_lines(spark, ["\u00e9;f;x", "z;f;x,X", "a;f;x;1", "a;f;y", "a;f;x", "b;f;,"]))
    top = N.top_names_of(entries, k=2)
    assert sorted(rows_of(top)) == [("x", 1, "a", 2), ("x", 2, "z", 1), ("y", 1, "a", 1)]
    plan = plan_of(N.top_names_of(entries, k=2))
    limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line or "Exchange" in line]
    assert ["Final" in limits[0], "Exchange" in limits[1], "Partial" in limits[2]] == [True] * 3


# ------------------------------------------------------------------ spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("rows_per_part", [3, 10_000])
def test_similar_names_equal_all_pairs(spark, rows_per_part):
    pick = random.Random(2)
    names = {"".join(pick.choice("ab\u00e9\U0001f600") for _ in range(pick.randrange(1, 6))) for _ in range(400)}
    names |= {"maria", "mraia", "marria", "mari", "marie", "x" * 300, "x" * 301, *"cdefgh"}
    table = spark.createDataFrame([(n, i) for i, n in enumerate(sorted(names))], "name string, lines long")
    lines = {n: i for i, n in enumerate(sorted(names))}
    key = lambda s: s.encode()
    want = [(a, b, lines[a], lines[b]) for a in names for b in names if key(a) < key(b) and one_edit(a, b)]
    got = rows_of(N.one_edit_apart(table, rows_per_part))
    assert sorted(got) == sorted(want)
    assert ("maria", "mraia") not in {r[:2] for r in got}


def test_a_rest_that_many_names_share_is_dealt_to_several_tasks(spark):
    from pyspark.sql import functions as F

    from polytally.operators.joins import join_spread

    many = spark.range(300).select(F.lit("k").alias("key"), F.col("id").alias("a"))
    other = spark.createDataFrame([("k", 1), ("k", 2), ("one", 3)], "key string, b long")
    left = many.union(spark.createDataFrame([("one", 7), ("none", 8)], "key string, a long"))
    joined = join_spread(left, other, "key", rows_per_part=20)
    assert sorted(rows_of(joined)) == sorted([("k", a, b) for a in range(300) for b in (1, 2)] + [("one", 7, 3)])
    spread = left.join(other, "key")
    assert same_rows(rows_of(joined), rows_of(spread))


# ------------------------------------------------------------------ history

DAY = dt.datetime(2024, 5, 1)
RECORDS = "record_id long, name string, genders array<string>, origins array<string>, updated_at timestamp"


def test_periods_have_no_gaps_and_returning_states_start_anew(spark):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    # made-up states of one name: three on the first day, then later days
    states = [(0, ["f"], ["x"]), (1, ["f"], ["x"]), (2, None, ["x"]), (30, [], ["x"]), (31, [], ["x"]), (80, ["f"], ["x"]), (81, ["f"], ["x", None]), (500, ["f"], ["x", None])]
    rows = [(i, "ada", g, o, at(h)) for i, (h, g, o) in enumerate(states)]
    rows += [(99, "ada", ["f"], ["x"], at(1)), (-1, "ada", ["m"], None, at(1)), (7, None, ["f"], [], at(0)), (8, "Ada", None, None, at(3))]
    got = rows_of(H.periods(spark.createDataFrame(rows, RECORDS)).select("name", "genders", "origins", "valid_from", "valid_to"))
    ends = [at(0), at(2), at(30), at(80), at(81), None]
    lists = [(["f"], ["x"]), (None, ["x"]), ([], ["x"]), (["f"], ["x"]), (["f"], ["x", None])]
    want = [("ada", g, o, start, end) for (g, o), start, end in zip(lists, ends, ends[1:])] + [("Ada", None, None, at(3), None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_current_periods_are_the_latest_records(spark):
    from polytally.plans.records import latest_record_per_name

    for sf in ("sf0.01", "odd"):
        current = H.register_history(spark, sf_dir(sf)).where("valid_to IS NULL").select("name", "genders", "origins")
        latest = latest_record_per_name(spark, sf_dir(sf)).select("name", "genders", "origins")
        assert same_rows(rows_of(current), rows_of(latest))


# ------------------------------------------------------------------ drift


def test_drift_bounds_and_missing_sides(spark):
    files = spark.createDataFrame([(1, "s"), (2, "s"), (3, "s"), (4, "alone"), (5, "apart"), (6, "apart")], "file_id long, sender string")
    counts = [(1, "x", 2), (1, "y", 2), (2, "x", 1), (2, "y", 1), (4, "x", 5), (5, "x", 1), (6, "y", 9)]  # made-up counts
    got = B.origin_drift_of(spark.createDataFrame(counts, "file_id long, origin string, n long"), files)
    assert sorted(rows_of(got)) == [(1, "s", 4, 0.0), (2, "s", 2, 0.0), (3, "s", 0, None), (4, "alone", 5, None), (5, "apart", 1, 1.0), (6, "apart", 9, 1.0)]
