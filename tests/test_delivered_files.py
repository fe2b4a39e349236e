"""Feed A files held as text land like a plain CSV reader reads them and load once."""

import csv
import io
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbscan import schemas
from curbscan.plans import feeds, studies
from curbscan.sources.feeds import land_csv_texts
from curbscan.sources.tables import read_table


def test_landed_rows_equal_a_csv_reader(spark, sf0001):
    # Made-up files: reordered and quoted columns, an unknown one, commas and quotes in a plate, a long field.
    made_up = [("x.csv", 'LicensePlate,Odd,Latitude\r\n"A,""1""",z,45.5\r\n ,,\r\n"",q,"1"\r\n'), ("e.csv", ""), ("h.csv", "Latitude\n"),
               ("l.csv", 'Odd,LicensePlate,Latitude\n"' + 'long ""text"", ' * 7000 + '",B2,45.5\n')]
    files = read_table(spark, sf0001, "feed_a_files").unionByName(spark.createDataFrame(made_up, "src_file string, body string"))
    want = Counter()
    for f in files.collect():
        for n, row in enumerate(csv.DictReader(io.StringIO(f.body, newline="")), 2):
            want[f.src_file, n, row.get("LicensePlate") or None, float(row["Latitude"]) if row["Latitude"] else None] += 1
    got = Counter((r.src_file, r.src_line, r.LicensePlate, r.Latitude) for r in land_csv_texts(files, schemas.FEED_A_CSV).collect())
    assert got == want and ("x.csv", 2, 'A,"1"', 45.5) in got


def test_files_load_once(spark, sf0001, tmp_path):
    spark.conf.set(feeds.READS_TABLE_SETTING, str(tmp_path / "reads"))
    try:
        first = feeds.load_feed_a_files(spark, sf0001)
        mark = read_table(spark, sf0001, "plate_reads").filter("no_techno = 0").agg(F.max("horodatage_lecture")).first()[0]
        assert first.count() > 0 and first.filter(F.col("horodatage_lecture") <= F.lit(mark)).count() == 0
        assert feeds.load_feed_a_files(spark, sf0001).count() == 0
    finally:
        spark.conf.unset(feeds.READS_TABLE_SETTING)


def test_plate_origins(spark, sf0001):
    answers, seen = {}, defaultdict(Counter)
    for r in sorted(read_table(spark, sf0001, "plate_registry").collect()):
        if r.rta is not None:
            answers[r.id_projet, r.plaque] = (r.municipalite, r.rta)
    for r in studies.plate_sightings_per_study(spark, sf0001).filter("plaque != 'NULL'").collect():
        origin = answers.get((r.id_projet, r.plaque), (None, None))
        seen[r.id_projet, r.no_demande][origin, "plates"] += 1
        seen[r.id_projet, r.no_demande][origin, "reads"] += r.reads
    got = studies.plate_origins_per_study(spark, sf0001).collect()
    assert sum(len(c) for c in seen.values()) == 2 * len(got) > 0
    for r in got:
        own, origin = seen[r.id_projet, r.no_demande], (r.municipalite, r.rta)
        total = sum(n for (_, kind), n in own.items() if kind == "plates")
        assert (r.plates, r.reads, r.plate_share) == (own[origin, "plates"], own[origin, "reads"], r.plates / total)
