"""Each line operator, run alone over the register, against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sf_dir
from test_oracle_tables import canon
from polytally.plans import operator_tables as OT

NAMES = [
    "to_records", "split_values", "explode_values", "normalize_values", "with_value_count",
    "keep_single_valued", "label_by_prefix", "count_by", "total_count", "percent_of_total", "sort_by_key",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_operator_matches_reference_sql(spark, sf, name):
    d = sf_dir(sf)
    got = rows_of(getattr(OT, f"{name}_table")(spark, d))
    want = duck(d).execute(getattr(OT, f"{name.upper()}_SQL")).fetchall()
    assert len(got) == len(want)
    assert canon(got) == canon(want)
