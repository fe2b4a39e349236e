"""Physical plan shape: pushdown reaches the scan and no job pairs rows blindly."""

import re

import pytest

from curbscan.plans import reports, roads, studies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [roads.reads_near_road, roads.linear_reference_reads, roads.segment_laps,
                                 roads.mirror_reads_across_road, roads.road_connectivity, studies.study_reads,
                                 reports.vehicle_window_reads, roads.study_area_hull])
def test_no_cartesian_or_nested_loop_join(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_study_dates_and_swap_vehicles_reach_the_scan(spark, sf0001):
    plan = _plan(studies.study_reads(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date_lecture", plan)
    plan = _plan(reports.vehicle_window_reads(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(sk_d_vehicule", plan)


def test_nearest_road_scans_candidates_once(spark, sf0001):
    plan = _plan(roads.reads_near_road(spark, sf0001))
    assert plan.count("ArrowEvalPython") == 1
