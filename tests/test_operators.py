"""Operators checked against brute-force Python on small made-up rows."""

import random

from pyspark.sql import functions as F

from curbscan.operators.hull import monotone_chain, point_hulls
from curbscan.operators.network import connected_components
from curbscan.operators.sequence import dense_index, ordered_groups


def _runs(values):
    out, n, prev = [], 0, object()
    for v in values:
        n += v != prev
        out.append(n)
        prev = v
    return out


def test_day_runs_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for f in range(6):
        for line in range(2, 2 + rng.randint(0, 30)):
            rows.append((f"file{f}", line, rng.choice(["a", "b", None])))
    rows.append(("file9", 2, "a"))
    df = spark.createDataFrame(rows, "src_file string, src_line int, d string")
    got = ordered_groups(df, [], F.col("src_file"), ["src_file", "src_line"], ["d"],
                         lambda p, c: ~p["d"].eqNullSafe(c["d"]), "run", index_col="idx")
    got = sorted((r.src_file, r.src_line, r.run, r.idx) for r in got.collect())
    ordered = sorted(rows)
    want = [(f, ln, run, i + 1) for i, ((f, ln, _), run) in enumerate(zip(ordered, _runs([d for *_, d in ordered])))]
    assert got == want


def test_dates_a_a_b_a(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("x", 2, "a"), ("y", 1, "b"), ("y", 2, "a")],
                               "src_file string, src_line int, d string")
    got = ordered_groups(df, [], F.col("src_file"), ["src_file", "src_line"], ["d"],
                         lambda p, c: ~p["d"].eqNullSafe(c["d"]), "run")
    assert [r.run for r in got.orderBy("src_file", "src_line").collect()] == [1, 1, 2, 3]


def test_sessions_split_on_gap_per_key(spark):
    rng = random.Random(3)
    rows = [(k, rng.randint(0, 20000)) for k in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, t long, id long")
    got = ordered_groups(df, ["k"], F.floor(F.col("t") / 1000), ["t", "id"], ["t"],
                         lambda p, c: (c["t"] - p["t"]) > 120, "s")
    got = {r.id: r.s for r in got.collect()}
    for k in ("a", "b"):
        seq = sorted((t, i) for i, (kk, t) in enumerate(rows) if kk == k)
        s, prev = 0, None
        for t, i in seq:
            s += prev is None or t - prev > 120
            prev = t
            assert got[i] == s


def test_dense_index_is_a_permutation(spark):
    df = spark.range(500).withColumn("b", F.col("id") % 7)
    got = [r.i for r in dense_index(df, ["id"], F.col("b"), "i").collect()]
    assert sorted(got) == list(range(1, 501))


def test_hull_square_with_inner_repeated_and_mid_edge_points():
    pts = [(0, 0), (10, 0), (10, 10), (0, 10), (5, 5), (5, 0), (0, 0), (10, 5), (3, 7)]
    assert monotone_chain(pts) == [(0, 0), (10, 0), (10, 10), (0, 10)]
    assert monotone_chain([(1, 1), (2, 2), (3, 3)]) == [(1, 1), (3, 3)]
    assert monotone_chain([(4, 4), (4, 4)]) == [(4, 4)]
    assert monotone_chain([]) == []


def test_point_hulls_contain_every_point(spark):
    rng = random.Random(5)
    pts = [(w, round(rng.uniform(-73.7, -73.5), 10), round(rng.uniform(45.4, 45.6), 10))
           for w in (0, 1) for _ in range(400)]
    df = spark.createDataFrame(pts, "wid long, x double, y double").repartition(4)
    hulls = {r.wid: [(p.x, p.y) for p in r.hull] for r in point_hulls(df).collect()}
    for w in (0, 1):
        scaled = [(round(x * 1e10), round(y * 1e10)) for ww, x, y in pts if ww == w]
        want = [(x / 1e10, y / 1e10) for x, y in monotone_chain(scaled)]
        assert hulls[w] == want


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 120))
    links = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(90)}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "segment long")
    ldf = spark.createDataFrame(sorted(links), "segment_a long, segment_b long")
    got = {r.segment: (r.component, r.size) for r in connected_components(ndf, ldf).collect()}
    for n in nodes:
        assert got[n] == (comps[n], sum(1 for m in nodes if comps[m] == comps[n]))


def test_null_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 1, 0), (None, 2, 500), ("a", 1, 0), ("a", 2, 50)], "k string, t long, id long")
    got = ordered_groups(df, ["k"], F.floor(F.col("t") / 1), ["t", "id"], ["t"],
                         lambda p, c: (c["t"] - p["t"]) > 120, "s")
    assert sorted((r.k or "", r.t, r.s) for r in got.collect()) == [("", 1, 1), ("", 2, 1), ("a", 1, 1), ("a", 2, 1)]


def test_two_level_stitch_equals_one_level(spark):
    rng = random.Random(21)
    rows = []
    for g in range(4):
        for f in range(rng.randint(1, 5)):
            for line in range(2, 2 + rng.randint(0, 12)):
                rows.append((f"2024-0{g + 1}-01/f{f}.csv", line, rng.choice(["a", "b"])))
    rows += [("top.csv", 2, "a"), ("top.csv", 3, "b")]
    df = spark.createDataFrame(rows, "src_file string, src_line int, d string")
    args = dict(keys=[], bucket=F.col("src_file"), order=["src_file", "src_line"], carry=["d"],
                starts=lambda p, c: ~p["d"].eqNullSafe(c["d"]), group_col="run", index_col="idx")
    one = sorted((r.src_file, r.src_line, r.run, r.idx) for r in ordered_groups(df, **args).collect())
    two = sorted((r.src_file, r.src_line, r.run, r.idx) for r in ordered_groups(
        df, coarse=lambda b: F.substring(b, 1, 10), **args).collect())
    assert one == two
    ordered = sorted(rows)
    assert [x[2] for x in one] == _runs([d for *_, d in ordered])


def test_road_components_match_union_find_on_delivered_roads(spark, sf001):
    from curbscan.plans import roads as jobs
    links = [(r.segment_a, r.segment_b) for r in jobs.road_connectivity(spark, sf001).collect()]
    got = {r.segment: (r.component, r.size) for r in jobs.road_network_components(spark, sf001).collect()}
    parent = {n: n for n in got}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for n in got:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    assert got == {n: (find(n), sizes[find(n)]) for n in got}


def test_numbered_rows_are_shuffled_only_for_their_window(spark):
    df = spark.createDataFrame([("a", 1, 1), (None, 5, 2), (None, 900, 3), ("a", 2000, 4), (None, 901, 5)], "k string, t long, id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ordered_groups(df, ["k"], F.floor(F.col("t") / 1000), ["t", "id"], ["t"], lambda p, c: (c["t"] - p["t"]) > 120, "s")
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.s for r in got.collect()} == {1: 1, 2: 1, 3: 2, 4: 2, 5: 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The rows for their window, once for the summary of buckets and once for the result; the summary to be stitched and joined.
    assert plan.count("Exchange hashpartitioning") == 4
