"""What jobs leave behind: report files of the command line and stored tables."""

from __future__ import annotations

import pytest

from conftest import rows_of, sf_dir
from polytally.cli import main
from polytally.plans import inbox, learning, outputs, records
from polytally.sources.register import register_lines

REGISTER = "ada;f;english, french;1\nbo;m;english;1\ncy;m,f;;2\ndee;m;french,;3\nemil;m;,x;4\n"
REPORTS = {
    "origin": "?\t2\nenglish\t2\nfrench\t2\nx\t1\n",
    "origin_count": "0\t2\n1\t2\n2\t1\n",
    "gender": "female\t1\nmale\t3\n",
    "gender_pct": "female\t25\nmale\t75\n",
}


def text_under(folder) -> str:
    return "".join(p.read_text() for p in sorted(folder.rglob("part-*")))


def test_command_line_writes_each_report(spark, tmp_path):
    source = tmp_path / "names.txt"
    source.write_text(REGISTER)
    for report, expected in REPORTS.items():
        assert main([report, str(source), str(tmp_path / report)]) == 0
        assert text_under(tmp_path / report) == expected
    assert main(["bundle", str(source), str(tmp_path / "all")]) == 0
    for report, expected in REPORTS.items():
        assert text_under(tmp_path / "all" / f"report={report}") == expected


def test_command_line_refuses_existing_folders_and_short_lines(spark, tmp_path):
    source = tmp_path / "names.txt"
    source.write_text(REGISTER)
    (tmp_path / "taken").mkdir()
    with pytest.raises(Exception, match="already exists"):
        main(["origin", str(source), str(tmp_path / "taken")])
    source.write_text(REGISTER + "fay\n")
    for report in (*REPORTS, "bundle"):
        with pytest.raises(Exception, match="malformed line"):
            main([report, str(source), str(tmp_path / f"short-{report}")])


def test_side_tables_hold_what_they_should(spark, scratch):
    d = sf_dir("sf0.001")
    loaded = records.lines_to_records(spark, d, f"{scratch}/records")
    short = records.short_lines(spark, f"{scratch}/records")
    assert short.columns == ["line_id", "file_id", "value"]
    assert loaded.count() + short.count() == register_lines(spark, d).count() > 0
    inbox.inbox_count_by_origin(spark, d, quarantine_path=f"{scratch}/unusable")
    assert sorted(rows_of(spark.read.parquet(f"{scratch}/unusable"))) == sorted(rows_of(inbox.inbox_quarantine(spark, d)))
    learning.gender_from_name(spark, d, metrics_path=f"{scratch}/accuracy")
    assert 0 < spark.read.parquet(f"{scratch}/accuracy").first().accuracy <= 1
    rows = outputs.name_report_bundle(spark, d, f"{scratch}/reports")
    assert spark.read.text(f"{scratch}/reports").count() == rows.count()
