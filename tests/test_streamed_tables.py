"""Tables that streams keep current: late and resent messages, restarts and failing batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from conftest import duck, rows_of, same_rows, sf_dir
from test_oracle_tables import canon
from polytally.plans import incremental as INC
from polytally.streaming import inbox as SI
from polytally.streaming import register as SR
from polytally.streaming import tables as ST


def land(spark, folder, number, rows, schema):
    """Adds one file to a folder that a stream reads."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"day={number}"))


@pytest.mark.parametrize(
    "report,want",
    [
        (SI.ORIGIN_COUNTS, {("x",): 2, ("y",): 1}),
        (SI.ORIGIN_HISTOGRAM, {(1,): 3}),
        (SI.GENDER_COUNTS, {("female",): 2, ("male",): 1}),
        (SI.HOURLY_ORIGIN_COUNTS, {(dt.datetime(2024, 3, 1, 5), "x"): 2, (dt.datetime(2024, 3, 1, 5), "y"): 1}),
    ],
    ids=["origins", "histogram", "genders", "hours"],
)
def test_first_deliveries_count_however_late_and_copies_never(spark, scratch, report, want):
    # made-up messages; the second file brings a first delivery of 29 days earlier
    sent = dt.datetime(2024, 3, 1, 5, 30)
    new, old = dt.datetime(2024, 3, 30), dt.datetime(2024, 3, 1, 6)
    ada, bo, cy = (1, "s", sent, new, "ada;f;x"), (2, "s", sent, old, "bo;m;x"), (3, "s", sent, new, "cy;f;y")
    short = (4, "s", sent, old, "short")
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "table")
    for number, messages in enumerate([[ada, ada], [bo, ada, short], [bo, cy, short]]):
        land(spark, inbox, number, messages, SI.INBOX_SCHEMA)
        SI.run_inbox_report(spark, os.path.join(inbox, "*"), table, report)
    assert {row[:-1]: row[-1] for row in rows_of(SI.stored_counts(spark, table, report))} == want
    assert rows_of(SI.quarantined(spark, table)) == [(4, "s", old, "short", "too_few_fields")]


def test_batches_written_again_change_nothing(spark, scratch):
    first, second = [(None, "x", 1), (None, "y", 1)], [(None, "x", 5)]
    schema = f"refused {SI.REFUSED}, origin string, n long"
    for rows in (first, second, second, first):
        ST.add_changes(spark.createDataFrame(rows, schema), scratch)
    assert sorted(rows_of(SI.stored_counts(spark, scratch, SI.ORIGIN_COUNTS))) == [("x", 5), ("y", 1)]


def test_no_batch_leaves_an_empty_table(spark, scratch):
    assert rows_of(SI.stored_counts(spark, scratch, SI.ORIGIN_COUNTS)) == []
    assert not ST.has_started(spark, scratch)


# ------------------------------------------------------------------ register

RECORDS = "record_id long, name string, genders array<string>, origins array<string>, frequency double, source string, updated_at timestamp"


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_newest_entry_wins_in_any_order_of_arrival(spark, scratch, order):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    records = [(1, "ada", ["f"], ["x"], 2.0, "a", at(5)), (2, "bo", ["m"], None, None, "a", at(9)), (3, "ada", ["m"], ["y"], 1.0, "a", at(4))]
    # made-up messages: a tie with the register, a tie of two messages, late and resent ones, nulls that replace
    days = [
        [(1, "s", at(5), at(6), "ada;f;z;1,5"), (2, "s", at(8), at(9), "bo;f;x")],
        [(3, "s", at(7), at(7), "cy;f;x,;.5"), (4, "s", at(7), at(7), "cy;;y;12"), (1, "s", at(5), at(6), "ada;f;z;1,5"), (6, "s", at(1), at(9), "short")],
        [(5, "s", at(3), at(9), "cy;m;late"), (7, "s", at(2), at(9), ";;x"), (8, "s", at(3), at(9), None)],
    ]
    typed = spark.createDataFrame(records, RECORDS)
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "table")
    for number, day in enumerate(order):
        land(spark, inbox, number, days[day], SI.INBOX_SCHEMA)
        SR.update_register(spark, os.path.join(inbox, "*"), typed, table)
    assert sorted(rows_of(SR.current_register(spark, table))) == [
        ("", [""], ["x"], None, at(2), 7),
        ("ada", ["f"], ["z"], 1.5, at(5), 1),
        ("bo", ["m"], None, None, at(9), None),
        ("cy", [""], ["y"], 12.0, at(7), 4),
    ]
    assert sorted(r.msg_id for r in SI.quarantined(spark, table).collect()) == [6, 8]


def test_a_register_without_messages_is_the_typed_one(spark, scratch):
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "table")
    land(spark, inbox, 0, [], SI.INBOX_SCHEMA)
    typed = spark.createDataFrame([(1, "ada", None, [], None, "a", dt.datetime(2024, 1, 1))], RECORDS)
    SR.update_register(spark, inbox, typed, table)
    SR.update_register(spark, inbox, typed, table)
    assert rows_of(SR.current_register(spark, table)) == [("ada", None, [], None, dt.datetime(2024, 1, 1), None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_register_update_matches_reference_sql(spark, sf):
    got = rows_of(SR.streaming_register_update(spark, sf_dir(sf)))
    assert canon(got) == canon(duck(sf_dir(sf)).execute(SR.STREAMING_REGISTER_UPDATE_SQL).fetchall())


# ------------------------------------------------------------------ origin counts of delivered files


def test_late_lines_late_files_and_failing_batches(spark, scratch):
    # made-up lines; file 2 is not known at first, file 3 is hidden and may hold anything
    day = dt.datetime(2024, 1, 1)
    folder, table = os.path.join(scratch, "lines"), os.path.join(scratch, "table")
    files = [(1, "in/a.txt"), (3, "in/_b.txt")]
    known = lambda rows: spark.createDataFrame(rows, "file_id long, file_path string")

    def counts(number, lines, files):
        if lines:
            land(spark, folder, number, [(i, f, n, value, day) for i, (f, n, value) in enumerate(lines)], INC.LINES_SCHEMA)
        INC.update_origin_counts(spark, os.path.join(folder, "*"), known(files), table)
        return dict(rows_of(INC.stored_origin_counts(spark, known(files), table)))

    assert counts(0, [(1, 1, "\ufeffada;f;x"), (1, 2, "bo;m;x"), (2, 1, "cy;m;y"), (3, 1, "hidden")], files) == {"x": 2}
    assert counts(1, [(1, 3, "dee;f;x,z"), (1, 4, "eve;f;y")], files) == {"x": 3, "y": 1, "z": 1}
    files.append((2, "in/c.txt"))
    assert counts(2, [], files) == {"x": 3, "y": 2, "z": 1}
    with pytest.raises(PySparkException):
        counts(3, [(2, 2, "fay;f;x"), (2, 3, "short;line")], files)
    assert dict(rows_of(INC.stored_origin_counts(spark, known(files), table))) == {"x": 3, "y": 2, "z": 1}
    with pytest.raises(PySparkException):  # the hidden file's malformed line counts once the file is shown
        INC.stored_origin_counts(spark, known([(3, "in/b.txt")]), table).collect()
