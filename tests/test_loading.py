"""Feed landing, incremental loads, reloads and the plate request on small made-up inputs."""

import datetime as dt
import os


from curbscan import schemas
from curbscan.operators import loading
from curbscan.plans.studies import register_new_plates
from curbscan.sources.feeds import conform_feed_a, land_csv_folder
from curbscan.sources.warehouse import reads_table, registry_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landing_binds_columns_by_header(spark, tmp_path):
    root = str(tmp_path / "feed")
    # Made-up vendor files: one in the usual order, one reordered without the
    # province column, one header-only and one empty.
    _write(f"{root}/2024-01-01/a_20240101.csv",
           "TimestampLocal,TimestampUtc,PatrollerId,Infraction,Latitude,Longitude,LicensePlate,LicensePlateState\n"
           "2024-01-01 07:00:00,2024-01-01 12:00:00,v1,O,45.5,-73.6,AAA111,QC\n"
           "2024-01-01 07:00:01,2024-01-01 12:00:01,v1,N,45.5,-73.6,BBB222,ON\n")
    _write(f"{root}/2024-01-02/b_20240102.csv",
           "LicensePlate,Longitude,Latitude,Infraction,PatrollerId,TimestampUtc,TimestampLocal\n"
           "CCC333,-73.7,45.6,N,v2,2024-01-02 12:00:00,2024-01-02 07:00:00\n")
    _write(f"{root}/2024-01-03/c_20240103.csv",
           "TimestampLocal,TimestampUtc,PatrollerId,Infraction,Latitude,Longitude,LicensePlate\n")
    _write(f"{root}/2024-01-04/d_20240104.csv", "")
    landed = {(r.src_file, r.src_line): r for r in land_csv_folder(spark, root, schemas.FEED_A_CSV).collect()}
    assert set(landed) == {("2024-01-01/a_20240101.csv", 2), ("2024-01-01/a_20240101.csv", 3),
                           ("2024-01-02/b_20240102.csv", 2)}
    r = landed[("2024-01-02/b_20240102.csv", 2)]
    assert (r.LicensePlate, r.Latitude, r.Longitude, r.PatrollerId, r.LicensePlateState) == (
        "CCC333", 45.6, -73.7, "v2", None)
    assert landed[("2024-01-01/a_20240101.csv", 3)].LicensePlateState == "ON"


def _raw(spark, rows):
    return spark.createDataFrame(rows, "src_file string, src_line int, TimestampUtc timestamp_ntz, "
                                       "PatrollerId string, Infraction string, Latitude double, Longitude double, "
                                       "LicensePlate string, LicensePlateState string")


def test_second_load_adds_nothing_and_day_runs_follow_delivery(spark, tmp_path):
    table = reads_table(spark, str(tmp_path / "reads"))
    table.create()
    t = dt.datetime
    # Made-up feed rows: dates a, a, b, a in delivery order give day runs 1, 1, 2, 3.
    raw = _raw(spark, [("f1.csv", 2, t(2024, 1, 1, 15), "v", "N", 45.5, -73.6, "P1", "QC"),
                       ("f1.csv", 3, t(2024, 1, 1, 16), "v", "O", 45.5, -73.6, "P2", "QC"),
                       ("f2.csv", 2, t(2024, 1, 2, 15), "v", "N", 45.5, -73.6, "P3", None),
                       ("f3.csv", 2, t(2024, 1, 1, 17), None, "N", 45.5, -73.6, None, None),
                       ("f3.csv", 3, None, "v", "N", 45.5, -73.6, "P5", None)])
    first = loading.load_feed_a(raw, conform_feed_a(raw), table)
    assert (first.status, first.raw_rows, first.new_rows) == ("load", 5, 4)
    rows = sorted(table.read().collect(), key=lambda r: r.sk_f_lect)
    assert [r.no_jour_lecture for r in rows] == [1, 1, 2, 3]
    assert [r.sk_f_lect for r in rows] == [1, 2, 3, 4]
    assert rows[3].sk_d_vehicule == "0" and rows[3].plaque == "NULL"
    again = loading.load_feed_a(raw, conform_feed_a(raw), table)
    assert again.status == "nothing new" and table.read().count() == 4
    empty = loading.load_feed_a(raw.limit(0), conform_feed_a(raw.limit(0)), table)
    assert empty.status == "no input"


def test_load_rejects_missing_coordinates(spark, tmp_path):
    table = reads_table(spark, str(tmp_path / "reads"))
    table.create()
    raw = _raw(spark, [("f.csv", 2, dt.datetime(2024, 1, 1, 15), "v", "N", None, -73.6, "P1", None)])
    try:
        loading.load_feed_a(raw, conform_feed_a(raw), table)
        raise AssertionError("expected a rejected load")
    except loading.RejectedLoad:
        pass
    assert table.read().count() == 0


def test_plate_request_registers_once(spark, tmp_path):
    t = dt.datetime
    reads = spark.createDataFrame(
        [(1, "v", t(2024, 1, 1, 15), dt.date(2024, 1, 1), "A1"), (2, "v", t(2024, 1, 2, 15), dt.date(2024, 1, 2), "B2"),
         (3, "v", t(2024, 1, 5, 15), dt.date(2024, 1, 5), "C3"), (4, "v", t(2024, 1, 2, 16), dt.date(2024, 1, 2), "NULL")],
        "sk_f_lect long, sk_d_vehicule string, horodatage_lecture timestamp, date_lecture date, plaque string")
    studies = spark.createDataFrame(
        [(10, "1", [(dt.date(2024, 1, 1), dt.date(2024, 1, 2))]),
         (10, "1bis", [(dt.date(2024, 1, 2), dt.date(2024, 1, 6)), (dt.date(2024, 1, 9), dt.date(2024, 1, 3))]),
         (11, "1", [])],
        "id_projet int, no_demande string, dates_collecte array<struct<`from`:date,`to`:date>>")
    registry = registry_table(spark, str(tmp_path / "registry"))
    registry.create(spark.createDataFrame([(7, 10, "A1", None, None, None, None), (8, 11, "B2", None, None, None, None)],
                                          schemas.REGISTRY))
    new = register_new_plates(reads, studies, registry, str(tmp_path / "export1"), str(tmp_path / "stage1"))
    got = sorted((r.id_projet, r.plaque, r.no_demande, r.id_plaque) for r in new.collect())
    assert [(p, pl, d) for p, pl, d, _ in got] == [(10, "B2", "1"), (10, "C3", "1bis"), (10, "NULL", "1")]
    assert sorted(i for *_, i in got) == [9, 10, 11]
    files = spark.read.option("header", "true").csv(str(tmp_path / "export1"))
    assert files.columns[:2] == ["NO_PLAQ", "champ2"] and files.count() == 3
    again = register_new_plates(reads, studies, registry, str(tmp_path / "export2"), str(tmp_path / "stage2"))
    assert again.count() == 0 and registry.read().count() == 5


def test_first_row_rule_skips_files_starting_before_the_mark(spark):
    t = dt.datetime
    # Made-up files: f1 starts before the mark but ends after it; f2 starts after.
    raw = spark.createDataFrame(
        [("f1.csv", 2, t(2024, 1, 1, 9), t(2024, 1, 1, 14)), ("f1.csv", 3, t(2024, 1, 1, 11), t(2024, 1, 1, 16)),
         ("f2.csv", 2, t(2024, 1, 1, 12), t(2024, 1, 1, 17)), ("f3.csv", 2, None, t(2024, 1, 1, 17))],
        "src_file string, src_line int, TimestampLocal timestamp_ntz, TimestampUtc timestamp_ntz")
    kept = {r.src_file for r in loading.files_passing_first_row_rule(raw, "2024-01-01 15:00:00.000000").collect()}
    assert kept == {"f2.csv", "f3.csv"}


def test_feed_b_then_feed_a_keeps_ids_unique(spark, tmp_path):
    from curbscan.sources.feeds import conform_feed_b
    table = reads_table(spark, str(tmp_path / "reads"))
    table.create()
    t = dt.datetime
    # Made-up feed B and feed A rows loaded into one warehouse.
    b = spark.createDataFrame([("b.csv", 2, t(2024, 1, 1, 9), "R", 45.5, -73.6, "X1"),
                               ("b.csv", 3, t(2024, 1, 1, 9, 5), "L", 45.5, -73.6, None)],
                              "src_file string, src_line int, TIME_SEEN timestamp_ntz, SCAN_SIDE string, "
                              "LATITUDE double, LONGITUDE double, PLATE string")
    assert [r.sk_f_lect for r in loading.load_feed_b(conform_feed_b(b), table, str(tmp_path / "quarantine")).collect()] == [1]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    a = _raw(spark, [("a.csv", 2, t(2024, 1, 2, 15), "v", "N", 45.5, -73.6, "P1", None)])
    loading.load_feed_a(a, conform_feed_a(a), table)
    ids = [r.sk_f_lect for r in table.read().collect()]
    assert sorted(ids) == [1, 2]


def test_named_warehouse_is_reused_between_runs(spark, sf0001, tmp_path):
    from curbscan.plans import feeds
    spark.conf.set(feeds.READS_TABLE_SETTING, str(tmp_path / "warehouse"))
    try:
        first = feeds.ingest_feed_a(spark, sf0001).count()
        again = feeds.ingest_feed_a(spark, sf0001).count()
    finally:
        spark.conf.unset(feeds.READS_TABLE_SETTING)
    assert first > 0 and again == 0


def test_plate_request_on_delivered_tables(spark, sf001, tmp_path):
    from curbscan.plans import studies as jobs
    from curbscan.sources.tables import read_table
    spark.conf.set("curbscan.registry.path", str(tmp_path / "registry"))
    try:
        first = jobs.plate_request(spark, sf001).collect()
        again = jobs.plate_request(spark, sf001).collect()
    finally:
        spark.conf.unset("curbscan.registry.path")
    new = jobs.new_study_plates(spark, sf001).collect()
    want = {}
    for r in new:
        key = (r.id_projet, r.plaque)
        want[key] = min(want.get(key, r.no_demande), r.no_demande)
    assert {(r.id_projet, r.plaque): r.no_demande for r in first} == want
    top = max(r.id_plaque for r in read_table(spark, sf001, "plate_registry").collect())
    ids = [r.id_plaque for r in first]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert again == []


def test_reload_replaces_only_feed_a(spark, sf001):
    from pyspark.sql import functions as F

    from curbscan.plans import feeds
    from curbscan.sources.tables import read_table
    out = feeds.reload_feed(spark, sf001)
    before = read_table(spark, sf001, "plate_reads")
    raw = read_table(spark, sf001, "feed_a_raw").filter(F.col("TimestampUtc").isNotNull())
    rows = out.collect()
    others = sorted(tuple(r) for r in out.filter(F.col("techno") != "feed_a").collect())
    assert others == sorted(tuple(r) for r in before.filter(F.col("techno") != "feed_a").collect())
    assert sum(1 for r in rows if r.techno == "feed_a") == raw.count()
    ids = [r.sk_f_lect for r in rows]
    assert len(set(ids)) == len(ids)
