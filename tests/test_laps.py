"""Lap numbering and direction on made-up reads."""

import datetime as dt


def _python_laps(near, reads):
    by_key = {}
    for r in near:
        rd = reads[r.sk_f_lect]
        by_key.setdefault((rd.sk_d_vehicule, r.segment), []).append((rd.us, r.sk_f_lect))
    tours = {}
    for key, rows in by_key.items():
        tour, prev = 0, None
        for us, sk in sorted(rows):
            tour += prev is None or us - prev > 120_000_000
            prev = us
            tours[sk] = (key, tour)
    return tours


def test_laps_direction_and_stays_match_python(spark, sf0001):
    from pyspark.sql import functions as F

    from curbscan.operators.roads import reads_near_roads
    from curbscan.plans import roads as jobs
    from curbscan.sources.tables import read_table
    reads = {r.sk_f_lect: r for r in read_table(spark, sf0001, "plate_reads").select(
        "sk_f_lect", "sk_d_vehicule", "plaque", F.unix_micros("horodatage_lecture").alias("us")).collect()}
    near = reads_near_roads(read_table(spark, sf0001, "plate_reads"), read_table(spark, sf0001, "road_segments"))
    near = near.select("sk_f_lect", F.col("road.segment").alias("segment"), F.col("road.pos").alias("pos")).collect()
    want = _python_laps(near, reads)
    got = {r.sk_f_lect: ((r.sk_d_vehicule, r.segment), r.tour) for r in jobs.segment_laps(spark, sf0001).collect()}
    assert got == want
    pos = {r.sk_f_lect: r.pos for r in near}
    laps = {}
    for sk, (key, tour) in want.items():
        laps.setdefault((*key, tour), []).append((reads[sk].us, sk))
    direction = {}
    for lap, rows in laps.items():
        rows.sort()
        d = pos[rows[-1][1]] - pos[rows[0][1]]
        direction[lap] = (len(rows), (d > 0) - (d < 0))
    got_dir = {(r.sk_d_vehicule, r.segment, r.tour): (r.reads, r.direction) for r in jobs.lap_direction(spark, sf0001).collect()}
    assert got_dir == direction
    # Stays: per segment, laps ordered by (first read time, vehicle, tour); runs of laps holding the plate.
    by_segment = {}
    for (veh, seg, tour), rows in laps.items():
        plates = {reads[sk].plaque for _, sk in rows} - {"NULL"}
        by_segment.setdefault(seg, []).append((min(us for us, _ in rows), veh, tour, plates))
    stays = set()
    for seg, ls in by_segment.items():
        ls.sort()
        open_runs = {}
        for k, (start, _, _, plates) in enumerate(ls):
            for p in plates:
                run = open_runs.get(p)
                if run and run[2] == k - 1:
                    open_runs[p] = (run[0], start, k, run[3] + 1)
                else:
                    if run:
                        stays.add((seg, p, run[0], run[1], run[3]))
                    open_runs[p] = (start, start, k, 1)
        for p, run in open_runs.items():
            stays.add((seg, p, run[0], run[1], run[3]))
    got_stays = {(r.segment, r.plaque, r.fs, r.ls, r.laps) for r in jobs.plate_stays_on_segment(spark, sf0001).select(
        "segment", "plaque", F.unix_micros("first_seen").alias("fs"), F.unix_micros("last_seen").alias("ls"), "laps").collect()}
    assert got_stays == stays


def test_pass_counts_and_occupancy_match_python(spark, sf0001):
    from pyspark.sql import functions as F

    from curbscan.operators.roads import reads_near_roads
    from curbscan.plans import roads as jobs
    from curbscan.sources.tables import read_table
    table = read_table(spark, sf0001, "plate_reads")
    reads = {r.sk_f_lect: r for r in table.select(
        "sk_f_lect", "sk_d_vehicule", "plaque", "date_lecture", F.unix_micros("horodatage_lecture").alias("us")).collect()}
    near = reads_near_roads(table, read_table(spark, sf0001, "road_segments")).select(
        "sk_f_lect", F.col("road.segment").alias("segment")).collect()
    laps = {}
    for sk, ((veh, seg), tour) in _python_laps(near, reads).items():
        laps.setdefault((veh, seg, tour), []).append(reads[sk])
    occupancy, passes = {}, {}
    for (veh, seg, tour), rows in laps.items():
        rows.sort(key=lambda r: (r.us, r.sk_f_lect))
        occupancy[(veh, seg, tour)] = (rows[0].us, len(rows), len({r.plaque for r in rows} - {"NULL"}))
        p = passes.setdefault((seg, rows[0].date_lecture), [0, 0, set()])
        p[0] += 1
        p[1] += len(rows)
        p[2].add(veh)
    got_occ = {(r.sk_d_vehicule, r.segment, r.tour): (r.us, r.reads, r.plates) for r in jobs.segment_lap_occupancy(
        spark, sf0001).select("sk_d_vehicule", "segment", "tour", F.unix_micros("lap_start").alias("us"), "reads",
                              "plates").collect()}
    assert got_occ == occupancy
    got_pass = {(r.segment, r.date_lecture): (r.laps, r.reads, r.vehicles)
                for r in jobs.segment_pass_counts(spark, sf0001).collect()}
    assert got_pass == {k: (v[0], v[1], len(v[2])) for k, v in passes.items()}


def test_weekly_right_share_matches_python(spark, sf0001):
    import datetime as dtm

    from pyspark.sql import functions as F

    from curbscan.operators.roads import reads_near_roads
    from curbscan.plans import roads as jobs
    from curbscan.sources.tables import read_table
    table = read_table(spark, sf0001, "plate_reads")
    reads = {r.sk_f_lect: r for r in table.select(
        "sk_f_lect", "sk_d_vehicule", "plaque", "date_lecture", F.unix_micros("horodatage_lecture").alias("us")).collect()}
    near = reads_near_roads(table, read_table(spark, sf0001, "road_segments")).select(
        "sk_f_lect", F.col("road.segment").alias("segment"), F.col("road.pos").alias("pos"),
        F.col("road.side").alias("side")).collect()
    info = {r.sk_f_lect: r for r in near}
    laps = {}
    for sk, ((veh, seg), tour) in _python_laps(near, reads).items():
        laps.setdefault((veh, seg, tour), []).append(sk)
    weeks = {}
    for sks in laps.values():
        sks.sort(key=lambda s: (reads[s].us, s))
        d = info[sks[-1]].pos - info[sks[0]].pos
        direction = (d > 0) - (d < 0)
        for sk in sks:
            side = info[sk].side
            if direction == 0 or side == 0:
                continue
            day = reads[sk].date_lecture
            key = (reads[sk].sk_d_vehicule, day - dtm.timedelta(days=day.weekday()))
            w = weeks.setdefault(key, [0, 0])
            w[0] += 1
            w[1] += side * direction == -1
    got = {(r.sk_d_vehicule, r.week_start): (r.reads, r.right_reads)
           for r in jobs.side_share_by_vehicle_week(spark, sf0001).collect()}
    assert got == {k: tuple(v) for k, v in weeks.items()}


def test_swap_window_side_share_matches_python(spark, sf0001):
    import datetime as dtm
    from zoneinfo import ZoneInfo

    from pyspark.sql import functions as F

    from curbscan.operators.roads import reads_near_roads
    from curbscan.plans import roads as jobs
    from curbscan.sources.tables import read_table
    zone = ZoneInfo("America/Montreal")
    table = read_table(spark, sf0001, "plate_reads")
    reads = {r.sk_f_lect: r for r in table.select(
        "sk_f_lect", "sk_d_vehicule", "plaque", F.unix_micros("horodatage_lecture").alias("us")).collect()}
    near = reads_near_roads(table, read_table(spark, sf0001, "road_segments")).select(
        "sk_f_lect", F.col("road.segment").alias("segment"), F.col("road.pos").alias("pos"),
        F.col("road.side").alias("side")).collect()
    info = {r.sk_f_lect: r for r in near}
    laps = {}
    for sk, ((veh, seg), tour) in _python_laps(near, reads).items():
        laps.setdefault((veh, seg, tour), []).append(sk)
    counted = []
    for sks in laps.values():
        sks.sort(key=lambda s: (reads[s].us, s))
        d = info[sks[-1]].pos - info[sks[0]].pos
        direction = (d > 0) - (d < 0)
        for sk in sks:
            if direction and info[sk].side:
                local = dtm.datetime.fromtimestamp(reads[sk].us / 1e6, dtm.timezone.utc).astimezone(zone)
                counted.append((reads[sk].sk_d_vehicule, local.replace(tzinfo=None), info[sk].side * direction == -1))
    got = {(r.sk_d_vehicule, r.swap_after): r for r in jobs.swap_window_side_share(spark, sf0001).collect()}
    for w in {(r.sk_d_vehicule, r.swap_after, r.swap_before) for r in read_table(spark, sf0001, "side_swaps").collect()}:
        mine = [(t, right) for v, t, right in counted if v == w[0]]
        inside = [right for t, right in mine if w[1] < t < w[2]]
        outside = [right for t, right in mine if not (w[1] < t < w[2])]
        row = got[(w[0], w[1])]
        assert (row.inside_reads, row.outside_reads) == (len(inside), len(outside))
        for share, flags in ((row.inside_right_share, inside), (row.outside_right_share, outside)):
            assert (share is None) if not flags else abs(share - sum(flags) / len(flags)) < 1e-12
