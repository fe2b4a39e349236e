"""Cars behind a shared vehicle id, against a plain search."""

import datetime as dt
import math
import random

from curbscan.operators.cars import separate_cars

START = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "sk_f_lect long, sk_d_vehicule string, horodatage_lecture timestamp, x_m double, y_m double"


def _cars(rows):
    """Chains found read by read."""
    car = {}
    for vehicle in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == vehicle), key=lambda r: (r[2], r[0]))
        before = {}
        for i, a in enumerate(own):
            for b in own[i + 1:]:
                elapsed = (b[2] - a[2]).total_seconds()
                if elapsed <= 120 and math.hypot(b[3] - a[3], b[4] - a[4]) <= 30 + 15 * elapsed:
                    before[b[0]] = a[0]
                    break
        for r in own:
            car[r[0]] = car[before[r[0]]] if r[0] in before else r[0]
    return car


def _found(spark, rows, **options):
    return {r.sk_f_lect: r.car for r in separate_cars(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_two_cars_under_one_id(spark):
    # Made-up cars 5 km apart, read in turns; ids fall, so the first read has the largest one.
    rows = [(1000 - i, "1", START + dt.timedelta(seconds=20 * i), 100.0 * i + 5000 * (i % 2), 0.0) for i in range(200)]
    found = _found(spark, rows)
    assert set(found.values()) == {1000, 999} and all(car == 1000 - (1000 - i) % 2 for i, car in found.items())


def test_cars_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("01"), START + dt.timedelta(seconds=rng.randrange(4000)), rng.uniform(0, 3000), rng.uniform(0, 3000))
            for i in rng.sample(range(10 ** 6), 600)]
    rows += [(10 ** 7 + i, "0", START + dt.timedelta(seconds=s), x, 9000.0)  # limits, and a repeated read
             for i, (s, x) in enumerate([(0, 0.0), (120, 1830.0), (240, 3660.5), (241, 3660.5), (241, 3660.5), (362, 3660.5)])]
    assert _found(spark, rows, span_s=150) == _cars(rows)


def test_no_reads(spark):
    assert _found(spark, []) == {}
