"""Each register job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, same_rows, sf_dir
from polytally.plans import reports as R


def test_reports_keep_key_order(spark):
    d = sf_dir("sf0.01")
    origins = [r[0] for r in rows_of(R.count_by_origin(spark, d))]
    assert origins == sorted(origins, key=lambda s: s.encode("utf-8"))
    buckets = [r[0] for r in rows_of(R.origin_count_histogram(spark, d))]
    assert buckets == sorted(buckets)


from polytally.plans import breakdowns as B

BREAKDOWN_CASES = [
    (B.gender_counts_by_origin, B.GENDER_COUNTS_BY_ORIGIN_SQL),
    (B.gender_percentage_by_origin, B.GENDER_PERCENTAGE_BY_ORIGIN_SQL),
    (B.gender_value_histogram, B.GENDER_VALUE_HISTOGRAM_SQL),
    (B.origin_count_histogram_by_gender, B.ORIGIN_COUNT_HISTOGRAM_BY_GENDER_SQL),
    (B.origin_pair_counts, B.ORIGIN_PAIR_COUNTS_SQL),
    (B.origin_counts_per_file, B.ORIGIN_COUNTS_PER_FILE_SQL),
    (B.origin_counts_per_sender, B.ORIGIN_COUNTS_PER_SENDER_SQL),
    (B.top_origins, B.TOP_ORIGINS_SQL),
    (B.distinct_names_per_origin, B.DISTINCT_NAMES_PER_ORIGIN_SQL),
    (B.names_with_conflicting_genders, B.NAMES_WITH_CONFLICTING_GENDERS_SQL),
    (B.gender_value_profile, B.GENDER_VALUE_PROFILE_SQL),
    (B.clean_count_by_origin, B.CLEAN_COUNT_BY_ORIGIN_SQL),
    (B.origin_label_variants, B.ORIGIN_LABEL_VARIANTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BREAKDOWN_CASES, ids=[c[0].__name__ for c in BREAKDOWN_CASES])
def test_breakdown_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    got = rows_of(job(spark, d))
    want = duck(d).execute(sql).fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want)
