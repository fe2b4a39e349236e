"""Nearest-road search, positions along roads and mirroring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbscan.functions import geo
from curbscan.operators.roads import (EDGE, broadcast_if_small, cell_index, metric_edges, nearest_cells, nearest_edge, pack,
                                      read_points, unpack, usable_roads)
from curbscan.plans import roads as road_jobs
from curbscan.sources.tables import read_table


def _line_edges(spark):
    # The line (0,0) -> (100,0) -> (100,100) in metres, as one road.
    rows = [(7, 0, 0.0, 0.0, 100.0, 0.0, 100.0, 0.0, 200.0),
            (7, 1, 100.0, 0.0, 100.0, 100.0, 100.0, 100.0, 200.0)]
    return spark.createDataFrame(rows, "segment long, i int, ax double, ay double, bx double, by double, "
                                       "len double, start double, total double")


@pytest.mark.parametrize("p,q,d,frac,m", [
    ((30, 4), (30, 0), 4, 0.15, (30, -4)), ((104, 50), (100, 50), 4, 0.75, (96, 50)),
    ((-3, 4), (0, 0), 5, 0.0, (3, -4)), ((95, 5), (95, 0), 5, 0.475, (95, -5)),
    ((50, 0), (50, 0), 0, 0.25, (50, 0)), ((30, 10), (30, 0), 10, 0.15, (30, -10))])
def test_closest_point_fraction_and_mirror(spark, p, q, d, frac, m):
    pts = spark.createDataFrame([(float(p[0]), float(p[1]))], "x_m double, y_m double")
    r = nearest_edge(pts, _line_edges(spark)).first().road
    assert (round(r.qx, 9), round(r.qy, 9)) == q and abs(r.d - d) < 1e-9
    assert abs(r.pos / r.total - frac) < 1e-12
    assert (round(2 * r.qx - p[0], 9), round(2 * r.qy - p[1], 9)) == m


def test_within_radius_keeps_ten_and_drops_eleven(spark):
    pts = spark.createDataFrame([(30.0, 10.0), (30.0, 11.0)], "x_m double, y_m double")
    got = [r.road is not None for r in nearest_edge(pts, _line_edges(spark), near_only=True).collect()]
    assert got == [True, False]


def _brute(spark, folder):
    edges = metric_edges(usable_roads(read_table(spark, folder, "road_segments"))).toPandas()
    pts = read_points(read_table(spark, folder, "plate_reads")).select("sk_f_lect", "x_m", "y_m").toPandas()
    ax, ay = edges["ax"].to_numpy(), edges["ay"].to_numpy()
    dx, dy = edges["bx"].to_numpy() - ax, edges["by"].to_numpy() - ay
    l2 = dx * dx + dy * dy
    out = {}
    for sk, px, py in pts.itertuples(index=False):
        t = np.where(l2 > 0, np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(l2 > 0, l2, 1), 0, 1), 0)
        d2 = (px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2
        best = min(range(len(d2)), key=lambda k: (d2[k], edges["segment"][k], edges["i"][k]))
        out[sk] = (int(edges["segment"][best]), math.sqrt(d2[best]))
    return out


def test_linear_reference_matches_brute_force(spark, sf0001):
    want = _brute(spark, sf0001)
    got = {r.sk_f_lect: (r.segment, r.distance_m) for r in road_jobs.linear_reference_reads(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, (seg, d) in want.items():
        assert got[k][0] == seg and abs(got[k][1] - d) < 1e-6


def test_near_and_off_network_partition_the_reads(spark, sf0001):
    reads = read_table(spark, sf0001, "plate_reads")
    near = {r.sk_f_lect for r in road_jobs.reads_near_road(spark, sf0001).collect()}
    off = {r.sk_f_lect for r in road_jobs.reads_off_network(spark, sf0001).collect()}
    assert not near & off
    assert near | off == {r.sk_f_lect for r in reads.select("sk_f_lect").collect()}


def test_mirroring_keeps_distance_and_twice_restores(spark, sf0001):
    mirrored = road_jobs.mirror_reads_across_road(spark, sf0001)
    reads = read_table(spark, sf0001, "plate_reads").select("sk_f_lect", "longitude", "latitude")
    m = geo.to_metres(mirrored.join(reads, "sk_f_lect"), "longitude_new", "latitude_new", "mx", "my")
    m = geo.to_metres(m, "longitude", "latitude", "px", "py")
    near = road_jobs.reads_near_road(spark, sf0001).select("sk_f_lect", "distance_m")
    for r in m.join(near, "sk_f_lect").collect():
        assert abs(math.hypot(r.mx - r.px, r.my - r.py) - 2 * r.distance_m) < 1e-5


def test_corrections_only_touch_selected_reads_and_do_not_stack(spark, sf0001):
    out = {r.sk_f_lect: r for r in road_jobs.apply_position_corrections(spark, sf0001).collect()}
    orig = {r.sk_f_lect: r for r in read_table(spark, sf0001, "plate_reads").collect()}
    moved = {r.sk_f_lect: r for r in road_jobs.mirror_reads_across_road(spark, sf0001).collect()}
    assert set(out) == set(orig)
    for k, row in out.items():
        if k in moved:
            assert abs(float(row.longitude) - moved[k].longitude_new) < 1e-9
            assert row.geom_point.x == float(row.longitude) and row.geom_point.y == float(row.latitude)
        else:
            assert row == orig[k]


def test_interpolate_point_along_line(spark):
    line = [(0.0, 0.0), (100.0, 0.0), (100.0, 0.0), (100.0, 100.0)]
    df = spark.createDataFrame([(line, f) for f in (0.0, 0.15, 0.5, 0.75, 1.0)],
                               "line array<struct<x:double,y:double>>, f double")
    got = [(round(r.p.x, 9), round(r.p.y, 9)) for r in df.select(geo.interpolate_point(F.col("line"), F.col("f")).alias("p")).collect()]
    assert got == [(0.0, 0.0), (30.0, 0.0), (100.0, 0.0), (100.0, 50.0), (100.0, 100.0)]


def test_geojson_roads(spark, tmp_path):
    from curbscan.sources.geojson import read_road_features
    # Made-up two-road collection.
    (tmp_path / "roads.geojson").write_text(
        '{"type": "FeatureCollection", "features": ['
        '{"type": "Feature", "properties": {"ID_TRC": 1, "NOM_VOIE": "Rue A"},'
        ' "geometry": {"type": "LineString", "coordinates": [[-73.6, 45.5], [-73.59, 45.51]]}},'
        '{"type": "Feature", "properties": {"ID_TRC": 2, "NOM_VOIE": "Rue B"}, "geometry": null}]}')
    rows = sorted(read_road_features(spark, str(tmp_path / "roads.geojson")).collect(), key=lambda r: r.ID_TRC)
    assert [(p.x, p.y) for p in rows[0].geometry] == [(-73.6, 45.5), (-73.59, 45.51)]
    assert rows[1].geometry is None and rows[1].NOM_VOIE == "Rue B"


def test_study_area_hull_matches_python(spark, sf0001):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from curbscan.operators.hull import monotone_chain
    zone = ZoneInfo("America/Montreal")
    reads = read_table(spark, sf0001, "plate_reads").select(
        "latitude", "geom_point", F.unix_micros("horodatage_lecture").alias("us")).collect()
    got = {(r.sk_d_vehicule, r.swap_after): r for r in road_jobs.study_area_hull(spark, sf0001).collect()}
    for w in read_table(spark, sf0001, "side_swaps").collect():
        pts = set()
        for r in reads:
            local = dt.datetime.fromtimestamp(r.us / 1e6, dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
            if float(r.latitude) != 0 and w.swap_after < local <= w.swap_before:
                pts.add((round(r.geom_point.x * 1e10), round(r.geom_point.y * 1e10)))
        row = got[(w.sk_d_vehicule, w.swap_after)]
        assert row.points == len(pts)
        assert [(round(p.x * 1e10), round(p.y * 1e10)) for p in row.hull] == monotone_chain(list(pts))


def test_road_side_matches_brute_force(spark, sf0001):
    from curbscan.operators.roads import nearest_road
    edges = metric_edges(usable_roads(read_table(spark, sf0001, "road_segments"))).toPandas()
    pts = read_points(read_table(spark, sf0001, "plate_reads"))
    got = {r.sk_f_lect: (r.road.segment, r.road.i, r.road.side) for r in nearest_road(
        pts, usable_roads(read_table(spark, sf0001, "road_segments")), near_only=True).collect()
        if r.road is not None}
    ax, ay = edges["ax"].to_numpy(), edges["ay"].to_numpy()
    dx, dy = edges["bx"].to_numpy() - ax, edges["by"].to_numpy() - ay
    l2 = dx * dx + dy * dy
    for r in pts.select("sk_f_lect", "x_m", "y_m").collect():
        if r.sk_f_lect not in got:
            continue
        px, py = r.x_m, r.y_m
        t = np.where(l2 > 0, np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(l2 > 0, l2, 1), 0, 1), 0)
        d2 = (px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2
        k = min(range(len(d2)), key=lambda j: (d2[j], edges["segment"][j], edges["i"][j]))
        side = int(np.sign(dx[k] * (py - ay[k]) - dy[k] * (px - ax[k])))
        assert got[r.sk_f_lect] == (int(edges["segment"][k]), int(edges["i"][k]), side)


def test_nearest_road_at_any_distance(spark):
    rng = random.Random(11)
    # Made-up edges in metres: a dense town, some country roads and one far away; points in town, between and far beyond.
    spots = [(rng.uniform(0, 3000), rng.uniform(5_000_000, 5_003_000), 80) for _ in range(300)]
    spots += [(rng.uniform(-60_000, 60_000), rng.uniform(4_950_000, 5_050_000), 3000) for _ in range(60)] + [(2_000_000.0, 9_000_000.0, 50)]
    lines = [(n, x, y, x + rng.uniform(-s, s), y + rng.uniform(-s, s)) for n, (x, y, s) in enumerate(spots)]
    edges = spark.createDataFrame(lines, "segment long, ax double, ay double, bx double, by double").withColumns(
        {"i": F.lit(0), "len": F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")), "start": F.lit(0.0), "total": F.lit(1.0)})
    spread = [3000, 80_000, 3_000_000]
    points = [(k, rng.uniform(-1, 1) * s, 5_000_000 + rng.uniform(-1, 1) * s) for k in range(300) for s in [rng.choice(spread)]]

    def gap(px, py, ax, ay, bx, by):
        dx, dy = bx - ax, by - ay
        t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
        return math.hypot(px - ax - t * dx, py - ay - t * dy)

    df = spark.createDataFrame(points, "id long, x_m double, y_m double")
    got = {r.id: r.road for r in nearest_edge(df, edges).collect()}
    for k, px, py in points:
        want = min((gap(px, py, *line[1:]), line[0]) for line in lines)
        assert (got[k].d, got[k].segment) == (pytest.approx(want[0], abs=1e-6), want[1])
    most = nearest_cells(df, edges).agg(F.max(F.size("cand"))).first()[0]
    assert most < len(lines) / 2


def test_packed_entries_come_back_from_any_part_of_a_column():
    counts = np.array([2, 0, 3, 1])
    fields = {n: np.arange(6) + k for k, n in enumerate(EDGE.names)}
    packed = pack(fields, counts, EDGE)
    assert packed.null_count == 0 and len(packed) == 4
    for rows in (packed, packed[1:], packed[2:3], packed[:0], packed.take(pa.array([2, None, 0]))):
        found, entries = unpack(rows, EDGE)
        sizes = [len(v) // EDGE.itemsize if v else 0 for v in rows.to_pylist()]
        assert found.tolist() == sizes and entries.tobytes() == b"".join(v or b"" for v in rows.to_pylist())
    assert all((unpack(packed, EDGE)[1][n] == v).all() for n, v in fields.items())


def test_edges_of_a_cell_reach_reads_as_one_plain_value(spark, sf0001):
    edges = metric_edges(usable_roads(spark.read.parquet(sf0001 + "/road_segments.parquet")))
    cells = cell_index(edges, 10.0, 100.0).persist()
    packed = broadcast_if_small(cells)
    assert packed.schema["cand"].dataType.typeName() == "binary"
    both = packed.withColumnRenamed("cand", "packed").join(cells, ["cx", "cy"])
    assert both.count() == cells.count() > 0
    assert both.filter(F.octet_length("packed") != F.size("cand") * EDGE.itemsize).isEmpty()
