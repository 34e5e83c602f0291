"""File, inbox and typed-register jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import math

import pytest

from conftest import duck, rows_of, sf_dir
from polytally.plans import files as FL
from polytally.plans import inbox as IN
from polytally.plans import records as RC

CASES = [
    (FL.input_file_listing, FL.INPUT_FILE_LISTING_SQL),
    (FL.file_audit, FL.FILE_AUDIT_SQL),
    (FL.redelivered_files, FL.REDELIVERED_FILES_SQL),
    (FL.redelivered_line_overlap, FL.REDELIVERED_LINE_OVERLAP_SQL),
    (IN.dedupe_inbox, IN.DEDUPE_INBOX_SQL),
    (IN.validate_inbox_lines, IN.VALIDATE_INBOX_LINES_SQL),
    (IN.inbox_quarantine, IN.INBOX_QUARANTINE_SQL),
    (IN.inbox_count_by_origin, IN.INBOX_COUNT_BY_ORIGIN_SQL),
    (RC.lines_to_records, RC.LINES_TO_RECORDS_SQL),
    (RC.record_count_by_origin, RC.RECORD_COUNT_BY_ORIGIN_SQL),
    (RC.record_origin_count_histogram, RC.RECORD_ORIGIN_COUNT_HISTOGRAM_SQL),
    (RC.record_gender_counts, RC.RECORD_GENDER_COUNTS_SQL),
    (RC.record_gender_percentage, RC.RECORD_GENDER_PERCENTAGE_SQL),
    (RC.latest_record_per_name, RC.LATEST_RECORD_PER_NAME_SQL),
]


def normal(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    out = [tuple(normal(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_job_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    got = rows_of(job(spark, d))
    want = duck(d).execute(sql).fetchall()
    assert len(got) == len(want)
    assert canon(got) == canon(want)


from polytally.plans import arrivals as AR

ARRIVAL_CASES = [
    (AR.late_lines_per_file, AR.LATE_LINES_PER_FILE_SQL),
    (AR.inbox_delay_by_sender, AR.INBOX_DELAY_BY_SENDER_SQL),
    (AR.origin_share_by_sender, AR.ORIGIN_SHARE_BY_SENDER_SQL),
]


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ARRIVAL_CASES, ids=[c[0].__name__ for c in ARRIVAL_CASES])
def test_arrival_job_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    got = canon(rows_of(job(spark, d)))
    want = canon(duck(d).execute(sql).fetchall())
    assert len(got) == len(want)
    assert all(all(close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))


def test_redelivered_files_match_brute_force(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    def at(hours):
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)

    base = ["x;m;fr", "y;f;de"]
    # file_id: (path, delivered after hours, lines in order of line_no)
    layout = {
        1: ("in/one.txt", 1, base),
        2: ("in/two.txt", 2, base),
        3: ("in/three.txt", 2, ["\ufeff" + base[0], base[1]]),
        4: ("in/four.txt", 3, [base[0], "y;f;DE"]),
        5: ("in/_hidden.txt", 0, base),
        6: ("in/six.txt", 4, ["z;f;it"]),
        7: ("in/seven.txt", 4, ["z;f;it"]),
        8: ("in/eight.txt", 5, []),
        9: ("in/nine.txt", 6, []),
        10: ("in/ten.txt", 7, [base[1], base[0]]),
        11: ("in/eleven.txt", 8, base[:1]),
        12: ("in/twelve.txt", 0.5, base),
        13: ("in/.dot.txt", 9, ["z;f;it"]),
    }
    files = pa.table(
        {
            "file_id": pa.array(list(layout), pa.int64()),
            "file_path": [p for p, _, _ in layout.values()],
            "sender": ["reg"] * len(layout),
            "delivered_at": pa.array([at(h) for _, h, _ in layout.values()], pa.timestamp("us", tz="UTC")),
            "declared_lines": pa.array([len(v) for _, _, v in layout.values()], pa.int64()),
        }
    )
    rows = [(f, i + 1, v) for f, (_, _, vs) in layout.items() for i, v in enumerate(vs)]
    lines = pa.table(
        {
            "line_id": pa.array(range(len(rows)), pa.int64()),
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int32()),
            "value": [r[2] for r in rows],
            "received_at": pa.array([at(10)] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(files, f"{scratch}/name_files.parquet")
    pq.write_table(lines, f"{scratch}/name_lines.parquet")

    def content(vs):
        return tuple(v.removeprefix("\ufeff") if i == 0 else v for i, v in enumerate(vs))

    visible = [f for f, (p, _, _) in layout.items() if not p.split("/")[-1].startswith(("_", "."))]
    ordered = sorted(visible, key=lambda f: (layout[f][1], f))
    expected = []
    for pos, f in enumerate(ordered):
        if not layout[f][2]:
            continue
        earlier = [g for g in ordered[:pos] if content(layout[g][2]) == content(layout[f][2])]
        if earlier:
            expected.append((f, earlier[0]))
    assert expected == [(1, 12), (2, 12), (3, 12), (7, 6)]
    assert rows_of(FL.redelivered_files(spark, scratch)) == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_inbox_delay_quantiles_within_rank_bound(spark, sf):
    import pandas as pd

    inbox = pd.read_parquet(f"{sf_dir(sf)}/inbox_lines.parquet").drop_duplicates("msg_id")
    inbox["delay"] = (inbox["received_at"] - inbox["sent_at"]) // pd.Timedelta(microseconds=1)
    got = rows_of(AR.inbox_delay_quantiles(spark, sf_dir(sf), accuracy=1000))
    assert [r[0] for r in got] == sorted(inbox["sender"].unique())
    for sender, messages, *values in got:
        delays = inbox.loc[inbox["sender"] == sender, "delay"]
        assert messages == len(delays)
        slack = messages / 1000 + 1
        for q, v in zip(AR.DELAY_QUANTILES, values):
            assert v in set(delays)
            below, upto = int((delays < v).sum()), int((delays <= v).sum())
            assert below <= q * messages + slack and upto >= q * messages - slack


def test_redelivered_line_overlap_matches_brute_force(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    def at(hours):
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)

    # file_id: (path, delivered after hours, lines in order of line_no)
    layout = {
        1: ("in/one.txt", 1, ["a;m;fr", "b;f;de", "c;m;it"]),
        2: ("in/two.txt", 2, ["d;f;es", "e;m;pt"]),
        3: ("in/three.txt", 3, ["\ufeffa;m;fr", "d;f;es", "x;m;nl", "x;m;nl"]),
        4: ("in/four.txt", 3, ["b;f;de", "e;m;pt", "y;f;be"]),
        5: ("in/_hidden.txt", 0, ["q;m;fr"]),
        6: ("in/six.txt", 4, ["q;m;fr", "x;m;nl", "x;m;nl", "a;m;fr"]),
        7: ("in/seven.txt", 5, ["z;f;gr", "z;f;gr"]),
        8: ("in/eight.txt", 6, []),
    }
    files = pa.table(
        {
            "file_id": pa.array(list(layout), pa.int64()),
            "file_path": [p for p, _, _ in layout.values()],
            "sender": ["reg"] * len(layout),
            "delivered_at": pa.array([at(h) for _, h, _ in layout.values()], pa.timestamp("us", tz="UTC")),
            "declared_lines": pa.array([len(v) for _, _, v in layout.values()], pa.int64()),
        }
    )
    rows = [(f, i + 1, v) for f, (_, _, vs) in layout.items() for i, v in enumerate(vs)]
    lines = pa.table(
        {
            "line_id": pa.array(range(len(rows)), pa.int64()),
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int32()),
            "value": [r[2] for r in rows],
            "received_at": pa.array([at(10)] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(files, f"{scratch}/name_files.parquet")
    pq.write_table(lines, f"{scratch}/name_lines.parquet")

    visible = [f for f, (p, _, _) in layout.items() if not p.split("/")[-1].startswith(("_", "."))]
    ordered = sorted(visible, key=lambda f: (layout[f][1], f))
    content = {f: [v.removeprefix("\ufeff") if i == 0 else v for i, v in enumerate(layout[f][2])] for f in visible}
    expected = []
    for pos, f in enumerate(ordered):
        sources = {}
        for v in content[f]:
            first = next((g for g in ordered[:pos] if v in content[g]), None)
            if first is not None:
                sources[first] = sources.get(first, 0) + 1
        if sources:
            src = min(sources, key=lambda g: (-sources[g], ordered.index(g)))
            n, rep = len(content[f]), sum(sources.values())
            expected.append((f, n, rep, rep * 100 // n, src, sources[src]))
    expected.sort()
    # Files 3 and 4 tie on delivery time; 6 repeats lines first held by 3 and 1.
    assert expected == [(3, 4, 2, 50, 1, 1), (4, 3, 2, 66, 1, 1), (6, 4, 3, 75, 3, 2)]
    assert rows_of(FL.redelivered_line_overlap(spark, scratch)) == expected
