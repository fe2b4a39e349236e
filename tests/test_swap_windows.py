"""The strongest span of reads on the left, against all spans."""

import datetime as dt
import random

from curbscan.operators.swaps import strongest_spans
from curbscan.plans import roads


def plain(reads):
    reads, best = sorted(reads), None
    for i in range(len(reads)):
        excess = 0
        for j in range(i, len(reads)):
            excess += 1 if reads[j][2] else -1
            if best is None or excess > best[0]:
                best = (excess, i, j)
    _, i, j = best
    inside, outside = reads[i:j + 1], reads[:i] + reads[j + 1:]
    return reads[i][0], reads[j][0], len(inside), sum(r[2] for r in inside), len(outside), sum(r[2] for r in outside)


def test_spans_equal_a_search_of_all_spans(spark):
    rng, base, rows, want = random.Random(8), dt.datetime(2024, 1, 1), [], {}
    # Made-up vehicles with few to many reads an hour; many times and totals tie.
    for v in range(60):
        hours = rng.choice([1, 5, 30])
        reads = [(base + dt.timedelta(minutes=rng.randrange(hours * 60)), v * 1000 + k, int(rng.random() < rng.choice([0.2, 0.5, 0.9])))
                 for k in range(rng.randint(1, 60))]
        rows += [(f"v{v}", *r) for r in reads]
        if any(r[2] for r in reads):
            want[f"v{v}"] = plain(reads)
    df = spark.createDataFrame(rows, "sk_d_vehicule string, horodatage_lecture timestamp, sk_f_lect long, left int")
    got = {r.sk_d_vehicule: tuple(r)[1:] for r in strongest_spans(df).collect()}
    assert got == want


def test_windows_of_the_delivered_reads(spark, sf0001):
    found = roads.find_swap_windows(spark, sf0001).collect()
    share = roads.side_share_by_vehicle_week(spark, sf0001).collect()
    totals = {v: (sum(r.reads for r in share if r.sk_d_vehicule == v), sum(r.reads - r.right_reads for r in share if r.sk_d_vehicule == v))
              for v in {r.sk_d_vehicule for r in share} - {"0", "1"}}
    assert {r.sk_d_vehicule: (r.inside_reads + r.outside_reads, r.inside_left + r.outside_left) for r in found} == {
        v: t for v, t in totals.items() if t[1]}
