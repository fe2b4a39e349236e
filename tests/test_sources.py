"""Landed open-data pages and road staging on made-up and odd inputs."""

import datetime as dt
import json
import os

import pytest

from curbscan.operators.roads import ConflictingRoads
from curbscan.plans import roads as jobs
from curbscan.sources import open_data


def _pages(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, resource_id string, page_offset int, fetched_at timestamp, "
                                       "http_status int, body string")


def _ok(records):
    return json.dumps({"success": True, "result": {"records": records}})


def test_latest_usable_fetch_wins_and_unreadable_bodies_are_set_apart(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up API responses: an old and a newer good fetch of page 0, a later
    # rate-limit error, and a truncated body.
    rows = [(1, "r", 0, t, 200, _ok([{"_id": 1, "ID_TRC": 10, "NOM_VOIE": "Old"}])),
            (2, "r", 0, t + dt.timedelta(hours=1), 200, _ok([{"_id": 1, "ID_TRC": 10, "NOM_VOIE": "New", "CLASSE": None}])),
            (3, "r", 0, t + dt.timedelta(hours=2), 429, json.dumps({"success": False, "error": {"message": "Rate limit"}})),
            (4, "r", 100, t, 200, _ok([{"_id": 2, "ID_TRC": 11}])),
            (5, "r", 100, t + dt.timedelta(hours=1), 200, '{"success": true, "result": {"recor')]
    pages = _pages(spark, rows)
    got = {r.record_id: r for r in open_data.road_records(pages).collect()}
    assert got[1].nom_voie == "New" and got[1].fetch_id == 2 and got[1].classe is None
    assert got[2].fetch_id == 4 and got[2].nom_voie is None
    parsed = open_data.parse_pages(pages)
    assert [r.fetch_id for r in open_data.unreadable_pages(parsed).collect()] == [5]
    assert [(r.fetch_id, r.message) for r in open_data.failed_fetches(parsed).collect()] == [(3, "Rate limit")]


def test_page_without_usable_fetch_fails_with_its_error(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pages = _pages(spark, [(1, "r", 0, t, 200, _ok([{"_id": 1}])),
                           (2, "r", 100, t, 500, json.dumps({"success": False, "error": {"message": "Server error"}}))])
    with pytest.raises(open_data.PageWithoutUsableFetch, match="Server error"):
        open_data.road_records(pages).collect()


def test_stage_roads_stops_on_conflicting_rows(spark, data_root):
    with pytest.raises(ConflictingRoads):
        jobs.stage_roads(spark, os.path.join(data_root, "odd"))


def test_stage_roads_one_row_per_segment(spark, sf001):
    rows = jobs.stage_roads(spark, sf001).collect()
    assert len(rows) == len({r.segment for r in rows}) and all(r.geometry is not None for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_feed_files_match_python(spark, data_root, scale):
    from collections import Counter

    from curbscan.plans import feeds
    from curbscan.sources.tables import read_table
    folder = os.path.join(data_root, scale)
    raw = read_table(spark, folder, "feed_a_raw")
    content = [c for c in raw.columns if c not in ("src_file", "src_line")]
    files = {}
    for r in raw.collect():
        files.setdefault(r.src_file, Counter())[tuple(r[c] for c in content)] += 1
    names = sorted(files)
    want = {(a, b, sum(files[a].values())) for i, a in enumerate(names) for b in names[i + 1:] if files[a] == files[b]}
    got = {(r.file_a, r.file_b, r.rows) for r in feeds.duplicate_feed_files(spark, folder).collect()}
    assert got == want
    if scale == "sf0.01":
        assert want
