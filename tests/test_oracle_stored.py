"""Stored-table, streaming and text-output jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sf_dir
from test_oracle_tables import canon
from polytally.plans import incremental as INC
from polytally.plans import outputs as O
from polytally.streaming import inbox as ST

CASES = [
    (INC.incremental_count_by_origin, INC.INCREMENTAL_COUNT_BY_ORIGIN_SQL),
    (ST.streaming_count_by_origin, ST.STREAMING_COUNT_BY_ORIGIN_SQL),
    (ST.streaming_origin_count_histogram, ST.STREAMING_ORIGIN_COUNT_HISTOGRAM_SQL),
    (ST.streaming_gender_percentage, ST.STREAMING_GENDER_PERCENTAGE_SQL),
    (ST.streaming_hourly_origin_counts, ST.STREAMING_HOURLY_ORIGIN_COUNTS_SQL),
    (O.origin_counts_text, O.ORIGIN_COUNTS_TEXT_SQL),
    (O.name_report_bundle, O.NAME_REPORT_BUNDLE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stored_job_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    got = rows_of(job(spark, d))
    want = duck(d).execute(sql).fetchall()
    assert len(got) == len(want)
    assert canon(got) == canon(want)


def test_origin_counts_text_keeps_file_order(spark):
    rows = rows_of(O.origin_counts_text(spark, sf_dir("sf0.01")))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [r[1].split("\t")[0] for r in rows]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
