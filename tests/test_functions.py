"""Time conversions, feed cleaning and projection on hand-made rows."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from curbscan.functions import geo
from curbscan.functions import time as tfn
from curbscan.sources.feeds import conform_feed_a, conform_feed_b


def _utc(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _micros(s):
    return int(_utc(s).timestamp() * 1_000_000)


def test_autumn_overlap_and_spring_gap(spark):
    df = spark.createDataFrame([("2023-11-05 01:30:00",), ("2023-03-12 02:30:00",)], "w string")
    got = df.select(F.unix_micros(tfn.local_wall_to_instant(F.to_timestamp_ntz("w"))).alias("m")).collect()
    # The repeated hour means the earlier instant; a time in the gap moves forward.
    assert [r.m for r in got] == [_micros("2023-11-05 05:30:00"), _micros("2023-03-12 07:30:00")]


def test_two_utc_instants_share_one_local_wall_time(spark):
    df = spark.createDataFrame([("2023-11-05 05:30:00",), ("2023-11-05 06:30:00",)], "w string")
    out = df.select(tfn.utc_wall_to_instant(F.to_timestamp_ntz("w")).alias("i"))
    rows = out.select(F.unix_micros("i").alias("m"),
                      F.date_format(tfn.instant_to_local_wall(F.col("i")), "yyyy-MM-dd HH:mm").alias("l")).collect()
    assert [r.l for r in rows] == ["2023-11-05 01:30", "2023-11-05 01:30"]
    assert rows[0].m != rows[1].m


def test_feed_a_edge_rows(spark):
    # Made-up feed rows around a mark of 2023-06-13 16:00 UTC.
    rows = [("f.csv", 2, "2023-06-14 03:59:59", None, "O", 45.5, -73.6, "ABCDEFGHIJKLMNOPQ", "QC"),
            ("f.csv", 3, "2023-06-14 04:00:00", "v1", "X", 45.5, -73.6, None, None),
            ("f.csv", 4, "2023-06-13 17:00:00", "v2", None, 45.5, -73.6, "007", None),
            ("f.csv", 5, None, "v3", "o", 0.0, 0.0, "x", None)]
    raw = spark.createDataFrame(rows, "src_file string, src_line int, ts string, PatrollerId string, Infraction string, "
                                      "Latitude double, Longitude double, LicensePlate string, LicensePlateState string")
    raw = raw.withColumn("TimestampUtc", F.to_timestamp_ntz("ts")).drop("ts")
    out = {r.src_line: r for r in conform_feed_a(raw).collect()}
    assert (str(out[2].date_lecture), out[2].heure_lecture, out[2].sk_d_vehicule, out[2].ind_infraction,
            out[2].plaque) == ("2023-06-13", 23, "0", 1, "ABCDEFGHIJKLMNO")
    assert (str(out[3].date_lecture), out[3].heure_lecture, out[3].ind_infraction, out[3].plaque) == (
        "2023-06-14", 0, 0, "NULL")
    assert (out[4].heure_lecture, out[4].ind_infraction, out[4].plaque) == (13, 0, "007")
    assert out[5].horodatage_lecture is None and out[5].date_lecture is None and out[5].ind_infraction == 0


def test_feed_a_without_province_column(spark):
    raw = spark.createDataFrame([("f.csv", 2, dt.datetime(2024, 1, 1, 12), "v", "N", 45.5, -73.6, "P1")],
                                "src_file string, src_line int, TimestampUtc timestamp_ntz, PatrollerId string, "
                                "Infraction string, Latitude double, Longitude double, LicensePlate string")
    assert conform_feed_a(raw).first().province_plaque is None


def test_feed_b_side_and_plate(spark):
    # Made-up feed B rows; plates stay exactly as sent.
    rows = [("b.csv", 2, "2024-11-03 01:30:00", "R", 45.5, -73.6, " ab c "),
            ("b.csv", 3, "2024-11-03 01:30:00", "l", 45.5, -73.6, None),
            ("b.csv", 4, None, "L", 45.5, -73.6, "X")]
    raw = spark.createDataFrame(rows, "src_file string, src_line int, t string, SCAN_SIDE string, LATITUDE double, "
                                      "LONGITUDE double, PLATE string").withColumn("TIME_SEEN", F.to_timestamp_ntz("t"))
    out = {r.src_line: r for r in conform_feed_b(raw).select(
        "src_line", "cote_lecture", "plaque", "heure_lecture", F.unix_micros("horodatage_lecture").alias("m")).collect()}
    assert (out[2].cote_lecture, out[2].plaque, out[2].heure_lecture, out[2].m) == (
        1, " ab c ", 1, _micros("2024-11-03 05:30:00"))
    assert out[3].cote_lecture == 0 and out[3].plaque is None
    assert out[4].cote_lecture == -1 and out[4].m is None


@pytest.mark.parametrize("lon,lat,e,n", [(-73.5, 45.5, 304800.000, 5040008.658),
                                         (-73.6, 45.5, 296984.975, 5040013.522),
                                         (-73.5673, 45.5017, 299540.647, 5040199.783),
                                         (-73.95, 45.42, 269582.625, 5031216.793)])
def test_projection_and_inverse(spark, lon, lat, e, n):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    df = geo.to_degrees(geo.to_metres(df, "lon", "lat", "x", "y"), "x", "y", "lon2", "lat2")
    r = df.first()
    assert abs(r.x - e) < 0.001 and abs(r.y - n) < 0.001
    assert abs(r.lon2 - lon) < 1e-9 and abs(r.lat2 - lat) < 1e-9


def test_conform_feed_a_matches_python(spark, sf001):
    from zoneinfo import ZoneInfo

    from curbscan.plans import feeds
    from curbscan.sources.tables import read_table
    zone = ZoneInfo("America/Montreal")
    step = decimal.Decimal("1e-10")

    def rnd(v):
        return None if v is None else decimal.Decimal(repr(v)).quantize(step, rounding=decimal.ROUND_HALF_EVEN)

    want = {}
    for r in read_table(spark, sf001, "feed_a_raw").collect():
        local = None if r.TimestampUtc is None else r.TimestampUtc.replace(tzinfo=dt.timezone.utc).astimezone(zone)
        want[(r.src_file, r.src_line)] = (
            r.PatrollerId if r.PatrollerId is not None else "0",
            None if local is None else local.date(), None if local is None else local.hour,
            rnd(r.Latitude), rnd(r.Longitude),
            r.LicensePlate[:15] if r.LicensePlate is not None else "NULL",
            1 if r.Infraction == "O" else 0, r.LicensePlateState)
    got = {(r.src_file, r.src_line): (r.sk_d_vehicule, r.date_lecture, r.heure_lecture, r.latitude, r.longitude,
                                      r.plaque, r.ind_infraction, r.province_plaque)
           for r in feeds.conform_feed_a(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_feed_b_matches_python(spark, data_root, scale):
    import os
    from zoneinfo import ZoneInfo

    from curbscan.plans import feeds
    from curbscan.sources.tables import read_table
    folder = os.path.join(data_root, scale)
    zone = ZoneInfo("America/Montreal")
    want = {}
    for r in read_table(spark, folder, "feed_b_raw").collect():
        t = r.TIME_SEEN
        instant = None if t is None else int(t.replace(tzinfo=zone, fold=0).timestamp() * 1_000_000)
        side = 1 if r.SCAN_SIDE == "R" else -1 if r.SCAN_SIDE == "L" else 0
        want[(r.src_file, r.src_line)] = (instant, None if t is None else t.date(), None if t is None else t.hour,
                                          side, r.PLATE)
    out = feeds.conform_feed_b(spark, folder).select(
        "src_file", "src_line", F.unix_micros("horodatage_lecture").alias("us"), "date_lecture", "heure_lecture",
        "cote_lecture", "plaque")
    got = {(r.src_file, r.src_line): (r.us, r.date_lecture, r.heure_lecture, r.cote_lecture, r.plaque)
           for r in out.collect()}
    assert got == want
