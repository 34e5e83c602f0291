"""The published register, message reviews, text export, monthly ranks and frequency outliers."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of, sf_dir
from test_oracle_tables import canon
from polytally.functions.vectorized import plain_number_text
from polytally.plans import publishing as P
from polytally.plans.records import latest_record_per_name, records_of
AT = lambda day, hour=0: dt.datetime(2024, 3, day, hour)


def test_most_sources_decide(spark):
    # made-up entries: source a backs x (2 of 3), b backs it, c does not; y has one backer of three
    rows = [("ada", "a", ["F", "f"], ["x"]), ("ada", "a", ["f"], ["X ", "x"]), ("ada", "a", None, ["?", ""]), ("ada", "b", ["m"], ["x", "y"]), ("ada", "c", ["f"], [None])]
    rows += [("bo", "a", ["m"], []), ("bo", "b", ["f"], None)]
    entries = spark.createDataFrame(rows, "name string, source string, genders array<string>, origins array<string>")
    assert sorted(rows_of(P.agreed_entries(entries))) == [("ada", 3, ["f"], ["x"]), ("bo", 2, [], [])]


def test_messages_meet_the_record_of_their_time(spark):
    records = [(1, "Ada", ["f"], ["x"], AT(1)), (2, "ada ", ["f"], ["y", "y"], AT(5)), (3, "ada", None, ["z"], AT(5)), (4, "ada", ["m"], [], AT(9)), (5, None, [], [], AT(1))]
    held = spark.createDataFrame(records, "record_id long, name string, genders array<string>, origins array<string>, updated_at timestamp")
    # made-up messages, before, at and long after the records' times
    told = [(10, AT(1), "ada;f;x"), (11, AT(5), "ADA;f;z,q"), (12, AT(4, 23), "ada;m,?;"), (13, dt.datetime(2023, 1, 1), "ada;f;b,a,b"), (14, AT(30), "ada;;x"), (15, AT(3), ";f;x")]
    got = P.changes_by_messages(spark.createDataFrame(told, "msg_id long, sent_at timestamp, value string"), held)
    assert sorted(rows_of(got)) == [
        (10, 1, [], [], [], []),
        (11, 3, ["f"], ["q"], [], []),
        (12, 1, ["m"], [], ["f"], ["x"]),
        (13, None, ["f"], ["a", "b"], [], []),
        (14, 4, [], ["x"], ["m"], []),
        (15, None, ["f"], ["x"], [], []),
    ]


# ------------------------------------------------------------------ text export


@pytest.mark.parametrize("x,text", [(12.0, "12"), (0.5, "0.5"), (1e-7, "0.0000001"), (1e22, "1" + "0" * 22), (100.0, "100"), (0.1 + 0.2, "0.30000000000000004"), (0.0, "0")])
def test_numbers_have_the_fewest_digits(x, text):
    assert plain_number_text(x) == text and float(text) == x


def test_entries_that_no_line_can_hold(spark):
    rows = [("ada", ["f", None, ""], ["x", "y"], 1.5), ("bo", None, [], 3.0), ("", ["m"], ["x"], None), ("cy", ["f"], [""], None), ("d;", ["f"], ["x"], 1.0)]
    rows += [("eve", ["f"], ["x,y"], 1.0), ("fay", ["f\n"], ["x"], 1.0), ("gus", ["m"], ["x"], float("nan")), ("h", ["m"], ["x"], float("inf")), ("i\r", ["m"], ["x"], 1.0)]
    table = spark.createDataFrame(rows, "name string, genders array<string>, origins array<string>, frequency double")
    got = [r.value for r in P.exported_lines(table).collect()]
    assert got == ["ada;f;x,y;1.5", "bo;;;3", ";m;x"] + [None] * 7


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_exported_text_reads_back(spark, scratch, sf):
    exported = P.register_text_export(spark, sf_dir(sf), f"{scratch}/text", f"{scratch}/unfit")
    latest = latest_record_per_name(spark, sf_dir(sf))
    assert exported.count() + spark.read.parquet(f"{scratch}/unfit").count() == latest.count()
    lines = spark.read.text(f"{scratch}/text").selectExpr("0L AS line_id", "0L AS file_id", "value")
    back = records_of(lines).select("name", "frequency", "_bad")
    want = latest.join(exported, "record_id").selectExpr("name", "frequency", "false")
    assert canon(rows_of(back)) == canon(rows_of(want))


# ------------------------------------------------------------------ trends
