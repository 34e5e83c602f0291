"""Line rules, text input and text output, on small inputs the tests build.

Every line here is made up for the test. Each edge case is written as a
one-line text file and run through the four register reports from text.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import PySparkException

from conftest import rows_of
from polytally.functions.arith import pct_exact, pct_float32
from polytally.plans import outputs as O
from polytally.plans import reports as R
from polytally.sources.text_files import read_lines, write_key_values

ORDINARY = [
    "aaron;m;english, biblical;0",
    "adele;f;french, german, english;0",
    "alex;m,f;english, dutch;0",
    "bjorn;m;scandinavian;0",
    "camille;f,m;french;0",
    "dara;f;;0",
    "emma;f;english, french, german;0",
    "farid;m;arabic;0",
    "gael;m;french;0",
]

FAIL = "FAIL"
SKIP = "SKIP"

# line, origin keys, n_origins, gender label
EDGE_CASES = [
    ("a;m;;0", ["?"], 0, "male"),
    ("a;m;x,;0", ["x"], 1, "male"),
    ("a;m;,x;0", ["?", "x"], 0, "male"),
    ("a;m;x,,y;0", ["x", "?", "y"], 3, "male"),
    ("a;m; ;0", [""], 1, "male"),
    ("a;m;x, ;0", ["x", ""], 2, "male"),
    ("a;m;,;0", [], FAIL, "male"),
    ("a;m;x,x,X;0", ["x", "x", "X"], 3, "male"),
    ("a;m;?;0", ["?"], 1, "male"),
    ("a;m;\tx\t;0", ["x"], 1, "male"),
    ("a;m;\u00a0x;0", ["\u00a0x"], 1, "male"),
    ("a;m;x,\u2028;0", ["x", "\u2028"], 2, "male"),
    ("a;m;x", ["x"], 1, "male"),
    (";m;x;0;extra", ["x"], 1, "male"),
    ("a;m;;", FAIL, FAIL, "male"),
    ("a;;", FAIL, FAIL, FAIL),
    (";;;", FAIL, FAIL, FAIL),
    ("", FAIL, FAIL, FAIL),
    ("a;;x;0", ["x"], 1, "female"),
    ("a;M;x;0", ["x"], 1, "female"),
    ("a; m;x;0", ["x"], 1, "female"),
    ("a;mixed;x;0", ["x"], 1, "male"),
    ("a;m,;x;0", ["x"], 1, "male"),
    ("a;m,m;x;0", ["x"], 1, SKIP),
    ("a;,m;x;0", ["x"], 1, SKIP),
    ("a;,;x;0", ["x"], 1, SKIP),
    ("name;gender;origin;other", ["origin"], 1, "female"),
    ('"a;b";m;x;0', ["m"], 1, "female"),
]


def write_text(folder: str, name: str, lines: list[str], newline: str = "\n") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + (newline if lines else ""))
    return path


def test_ordinary_input(spark, scratch):
    lines = read_lines(spark, write_text(scratch, "names.txt", ORDINARY))
    assert rows_of(R.origin_counts_of(lines)) == [
        ("?", 1), ("arabic", 1), ("biblical", 1), ("dutch", 1), ("english", 4),
        ("french", 4), ("german", 2), ("scandinavian", 1),
    ]
    assert rows_of(R.origin_histogram_of(lines)) == [(0, 1), (1, 4), (2, 2), (3, 2)]
    assert rows_of(R.gender_counts_of(lines)) == [("female", 3), ("male", 4)]
    assert rows_of(R.gender_percentage_of(lines)) == [("female", 42), ("male", 57)]


@pytest.mark.parametrize("line,keys,n_origins,gender", EDGE_CASES, ids=[repr(c[0]) for c in EDGE_CASES])
def test_edge_case(spark, scratch, line, keys, n_origins, gender):
    lines = read_lines(spark, write_text(scratch, "one.txt", [line]))
    if keys == FAIL:
        with pytest.raises(PySparkException):
            R.origin_counts_of(lines).collect()
    else:
        got = {r[0]: r[1] for r in rows_of(R.origin_counts_of(lines))}
        want: dict[str, int] = {}
        for k in keys:
            want[k] = want.get(k, 0) + 1
        assert got == want
    if n_origins == FAIL:
        with pytest.raises(PySparkException):
            R.origin_histogram_of(lines).collect()
    else:
        assert rows_of(R.origin_histogram_of(lines)) == [(n_origins, 1)]
    if gender == FAIL:
        with pytest.raises(PySparkException):
            R.gender_counts_of(lines).collect()
    elif gender == SKIP:
        assert rows_of(R.gender_counts_of(lines)) == []
        assert rows_of(R.gender_percentage_of(lines)) == []
    else:
        assert rows_of(R.gender_counts_of(lines)) == [(gender, 1)]
        assert rows_of(R.gender_percentage_of(lines)) == [(gender, 100)]


@pytest.mark.parametrize(
    "n,total,float32,exact",
    [(2, 3, 66, 66), (1, 101, 0, 0), (29, 100, 29, 29), (7, 7, 100, 100),
     (217582, 262147, 83, 82), (671089, 671089, 99, 100)],
)
def test_percentage_arithmetic(spark, n, total, float32, exact):
    df = spark.createDataFrame([(n, total)], "n bigint, total bigint")
    assert rows_of(df.select(pct_float32("n", "total"), pct_exact("n", "total"))) == [(float32, exact)]


def test_empty_file_gives_no_rows(spark, scratch):
    lines = read_lines(spark, write_text(scratch, "empty.txt", []))
    for report in (R.origin_counts_of, R.origin_histogram_of, R.gender_counts_of, R.gender_percentage_of):
        assert rows_of(report(lines)) == []


def test_line_endings_and_byte_order_mark(spark, scratch):
    folder = os.path.join(scratch, "endings")
    os.makedirs(folder)
    with open(os.path.join(folder, "mixed.txt"), "wb") as fh:
        fh.write("\ufeffa;m;x;0\nb;f;y;0\r\nc;m;z;0\rd;f;w;0".encode("utf-8"))
    values = sorted(r[0] for r in rows_of(read_lines(spark, folder)))
    assert values == ["a;m;x;0", "b;f;y;0", "c;m;z;0", "d;f;w;0"]


def test_folder_skips_hidden_files_and_reads_gzip(spark, scratch):
    folder = os.path.join(scratch, "dir")
    write_text(folder, "a.txt", ["a;m;x;0"])
    with gzip.open(os.path.join(folder, "b.gz"), "wt", encoding="utf-8") as fh:
        fh.write("b;f;y;0\n")
    write_text(folder, "_skip", ["bad"])
    write_text(folder, ".skip", ["bad"])
    assert sorted(r[0] for r in rows_of(read_lines(spark, folder))) == ["a;m;x;0", "b;f;y;0"]


def test_invalid_utf8_becomes_replacement_character(spark, scratch):
    path = os.path.join(scratch, "bad.txt")
    with open(path, "wb") as fh:
        fh.write(b"a;m;\xe9,,;0\n")
    lines = read_lines(spark, path)
    assert rows_of(R.origin_counts_of(lines)) == [("\ufffd", 1)]
    assert rows_of(R.origin_histogram_of(lines)) == [(1, 1)]


def test_sink_writes_exact_bytes_in_key_order(spark, scratch):
    df = spark.createDataFrame([("é", 4), ("Z", 5), ("", 1), ('a"b', 3), ("?", 2)], "k string, v bigint")
    out = os.path.join(scratch, "out")
    write_key_values(df, out, "k", "v")
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as fh:
        assert fh.read() == '\t1\n?\t2\nZ\t5\na"b\t3\né\t4\n'.encode("utf-8")


def test_numeric_keys_sort_by_value(spark, scratch):
    many = "a;m;" + ",".join(f"o{i}" for i in range(10)) + ";0"
    lines = read_lines(spark, write_text(scratch, "n.txt", [many, "b;f;x,y;0"]))
    out = os.path.join(scratch, "hist")
    O.run_report(spark, "origin_count", lines, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "2\t1\n10\t1\n"


def test_sink_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    out = os.path.join(scratch, "twice")
    write_key_values(df, out, "k", "v")
    with pytest.raises(PySparkException):
        write_key_values(df, out, "k", "v")


def test_bundle_writes_four_folders_or_nothing(spark, scratch):
    good = read_lines(spark, write_text(scratch, "good.txt", ORDINARY))
    out = os.path.join(scratch, "bundle")
    O.run_report(spark, "bundle", good, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("report=")) == [
        "report=gender", "report=gender_pct", "report=origin", "report=origin_count",
    ]
    bad = read_lines(spark, write_text(scratch, "bad.txt", ORDINARY + ["x;m;,;0"]))
    failed = os.path.join(scratch, "failed")
    with pytest.raises(PySparkException):
        O.run_report(spark, "bundle", bad, failed)
    assert not os.path.exists(failed)
