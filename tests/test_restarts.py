"""Stopped jobs leave nothing half done, and results don't depend on how tables are stored."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from curbscan.functions import time as tfn
from curbscan.operators import loading
from curbscan.plans import streams
from curbscan.plans.roads import apply_corrections, mirrored_reads
from curbscan.plans.studies import register_new_plates
from curbscan.sources import fs
from curbscan.sources.feeds import conform_feed_a
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import reads_table, registry_table


class Stop(Exception):
    pass


def _raw(spark, hours):
    # Made-up feed rows, one read per hour.
    rows = [("f.csv", n + 2, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "v", "N", 45.5, -73.6, f"P{h}", "QC")
            for n, h in enumerate(hours)]
    return spark.createDataFrame(rows, "src_file string, src_line int, TimestampUtc timestamp_ntz, PatrollerId string, "
                                       "Infraction string, Latitude double, Longitude double, LicensePlate string, "
                                       "LicensePlateState string")


def test_load_stopped_after_its_append_is_not_repeated(spark, tmp_path, monkeypatch):
    table = reads_table(spark, str(tmp_path / "reads"))
    table.create()
    first = _raw(spark, range(3))
    loading.load_feed_a(first, conform_feed_a(first), table)
    more, record, calls = _raw(spark, range(30)), loading.record_load, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:  # the ids are reserved, the rows are stored, the mark isn't
            raise Stop
        record(*args)

    monkeypatch.setattr(loading, "record_load", stopping)
    with pytest.raises(Stop):
        loading.load_feed_a(more, conform_feed_a(more), table)
    monkeypatch.undo()
    assert loading.load_feed_a(more, conform_feed_a(more), table).status == "nothing new"
    last = _raw(spark, range(40))
    loading.load_feed_a(last, conform_feed_a(last), table)
    stored = table.read().collect()
    assert len(stored) == len({r.sk_f_lect for r in stored}) == len({r.plaque for r in stored}) == 40


def test_no_request_file_without_a_registered_plate(spark, tmp_path, monkeypatch):
    day = dt.date(2024, 1, 1)
    reads = spark.createDataFrame([(1, "v", dt.datetime(2024, 1, 1, 15), day, "A1")],
                                  "sk_f_lect long, sk_d_vehicule string, horodatage_lecture timestamp, date_lecture date, "
                                  "plaque string")
    studies = spark.createDataFrame([(10, "1", [(day, day)])],
                                    "id_projet int, no_demande string, dates_collecte array<struct<`from`:date,`to`:date>>")
    registry = registry_table(spark, str(tmp_path / "registry"))
    registry.create()

    def stopping(rows):
        raise Stop

    monkeypatch.setattr(registry, "append", stopping)
    with pytest.raises(Stop):
        register_new_plates(reads, studies, registry, str(tmp_path / "files"), str(tmp_path / "rows"))
    assert not fs.exists(spark, str(tmp_path / "files"))
    monkeypatch.undo()

    # The next run stops after the append, before the files appear.
    rename = fs.rename
    monkeypatch.setattr(fs, "rename", lambda s, a, b: stopping(a) if b == str(tmp_path / "files") else rename(s, a, b))
    with pytest.raises(Stop):
        register_new_plates(reads, studies, registry, str(tmp_path / "files"), str(tmp_path / "rows2"))
    assert registry.read().count() == 1 and not fs.exists(spark, str(tmp_path / "files"))
    monkeypatch.undo()

    row, = register_new_plates(reads, studies, registry, str(tmp_path / "files"), str(tmp_path / "rows3")).collect()
    assert (row.plaque, registry.read().count()) == ("A1", 1)
    assert fs.read_text(spark, str(tmp_path / "files" / "10_1.csv")) == f"NO_PLAQ,champ2\nA1,{row.id_plaque}"
    assert register_new_plates(reads, studies, registry, str(tmp_path / "more"), str(tmp_path / "rows4")).count() == 0
    assert not fs.exists(spark, str(tmp_path / "more"))


def test_instants_do_not_depend_on_a_session_with_daylight_saving(spark):
    walls = ["2023-03-12 02:30:00.000001", "2023-11-05 01:30:00", "2023-07-01 00:00:00", "1969-12-31 23:59:59.5"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Montreal")
        for wall in walls:
            got = spark.range(1).select(tfn.micros(tfn.utc_wall_to_instant(tfn.ntz_literal(wall)))).first()[0]
            since = dt.datetime.fromisoformat(wall) - dt.datetime(1970, 1, 1)
            assert got == since // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("plate_reads", "plate_registry"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for job in (streams.stream_vehicle_day_counts, streams.stream_new_plate_alerts):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, sf0001).collect()) != []


def test_corrections_follow_the_table_and_never_stack(spark, sf0001, tmp_path):
    roads, delivered = (read_table(spark, sf0001, name) for name in ("road_segments", "plate_reads"))
    # Made-up windows: every vehicle had its cameras swapped all the time.
    swaps = delivered.select("sk_d_vehicule", F.expr("timestamp_ntz'2000-01-01'").alias("swap_after"),
                             F.expr("timestamp_ntz'2100-01-01'").alias("swap_before")).distinct()
    table = reads_table(spark, str(tmp_path / "reads"))
    days = F.dayofmonth("date_lecture") % 2

    def correct(name):
        apply_corrections(table, roads, swaps, str(tmp_path / name))
        return {r.sk_f_lect: (r.latitude, r.longitude) for r in table.read().collect()}

    everything = {r.sk_f_lect: (r.latitude, r.longitude) for r in delivered.collect()}
    table.create(delivered.filter(days == 0))
    first = correct("first")
    table.append(delivered.filter(days == 1))
    second = correct("second")
    moved = {i for i in everything if second[i] != everything[i]}
    expected = {r.sk_f_lect for r in mirrored_reads(delivered, roads, swaps).collect()}
    assert moved and moved <= expected
    assert first.items() <= second.items()
    assert correct("third") == second
    # A reload hands out new ids; the same reads are corrected under them.
    table.replace(delivered.withColumn("sk_f_lect", F.col("sk_f_lect") + 1))
    assert correct("reloaded") == {i + 1: position for i, position in second.items()}
