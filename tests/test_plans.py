"""Physical plans of the main reports: what a large cluster would run."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from polytally.plans import reports as R


@pytest.fixture()
def plan_text(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reports_aggregate_partially_and_stay_in_the_jvm(spark, plan_text):
    d = sf_dir("sf0.01")
    for job in (R.count_by_origin, R.origin_count_histogram, R.gender_counts, R.gender_percentage):
        df = job(spark, d)
        df.collect()
        plan = plan_text(df)
        assert "partial_count" in plan, job.__name__
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, plan_text):
    plan = plan_text(R.count_by_origin(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<file_id:bigint,line_no:int,value:string>" in plan
    assert "received_at" not in plan


def test_percentage_total_reuses_the_counts_exchange(spark, plan_text):
    df = R.gender_percentage(spark, sf_dir("sf0.01"))
    df.collect()
    assert "ReusedExchange" in plan_text(df)


def test_visible_file_list_is_broadcast_after_its_size_check(spark, plan_text):
    df = R.count_by_origin(spark, sf_dir("sf0.01"))
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)
