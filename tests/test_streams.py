"""Stream jobs equal the same computation done in one batch."""

from pyspark.sql import functions as F

from curbscan.plans import reports, streams
from curbscan.sources.tables import read_table
from curbscan.streaming import laps


def test_vehicle_day_counts_equal_batch_counts(spark, sf0001):
    got = {(r.sk_d_vehicule, r.date_lecture): (r.reads, r.infractions)
           for r in streams.stream_vehicle_day_counts(spark, sf0001).collect()}
    want = {(r.sk_d_vehicule, r.date_lecture): (r.reads, r.infractions)
            for r in reports.daily_vehicle_activity(spark, sf0001).collect()}
    assert got == want


def test_new_plate_alerts_once_per_unregistered_plate(spark, sf0001):
    got = streams.stream_new_plate_alerts(spark, sf0001).collect()
    reads = read_table(spark, sf0001, "plate_reads").filter(F.col("plaque") != "NULL")
    known = {r.plaque for r in read_table(spark, sf0001, "plate_registry").select("plaque").collect()}
    rows = sorted(reads.select("sk_f_lect", "plaque", "sk_d_vehicule").collect())
    want = {}
    for r in rows:
        if r.plaque not in known:
            first, n = want.get(r.plaque, (r, 0))
            want[r.plaque] = (first, n + 1)
    assert len(got) == len({r.plaque for r in got}) == len(want)
    for r in got:
        first, n = want[r.plaque]
        assert (r.first_id, r.sk_d_vehicule, r.reads) == (first.sk_f_lect, first.sk_d_vehicule, n)


def _laps(rows):
    return {(r.sk_d_vehicule, r.segment, r.horodatage_tour): (r.last_read, r.reads, r.plates) for r in rows}
