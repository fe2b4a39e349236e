"""Feed jobs: conforming, loading, reloading and auditing vendor feed deliveries.

Each public function takes a session and the folder holding the delivered
tables and returns the job's result as a DataFrame. Jobs that write create
their warehouse tables under the session's shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbscan import schemas
from curbscan.functions import time as tfn
from curbscan.functions.clean import clean_plate, vehicle_or_missing
from curbscan.operators import loading
from curbscan.session import new_work_path
from curbscan.settings import FEED_A_NAME, LOCAL_TZ
from curbscan.sources.feeds import conform_feed_a as conform_a
from curbscan.sources.feeds import conform_feed_b as conform_b
from curbscan.sources.feeds import csv_files, land_csv_texts
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import VersionedTable, reads_table

log = logging.getLogger(__name__)

READS_TABLE_SETTING = "curbscan.reads.path"
REGISTRY_TABLE_SETTING = "curbscan.registry.path"


def warehouse_from(spark: SparkSession, data_dir: str) -> VersionedTable:
    """The reads warehouse the writing jobs work on.

    When the session names one in ``curbscan.reads.path`` that table is used
    (and created from the delivered reads only if it has no version yet);
    otherwise a fresh table under the shared work folder is created from the
    delivered reads, partitioned by local date.
    """
    path = spark.conf.get(READS_TABLE_SETTING, None) or new_work_path(spark, "reads")
    table = reads_table(spark, path)
    if not table.exists():
        delivered = read_table(spark, data_dir, "plate_reads")
        table.create(delivered)
        loading.record_initial_state(table, delivered)
    return table


def conform_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed A raw row cleaned and typed into warehouse columns."""
    out = conform_a(read_table(spark, data_dir, "feed_a_raw"))
    return out.select("src_file", "src_line", "sk_d_vehicule", "horodatage_lecture", "date_lecture",
                      "heure_lecture", "latitude", "longitude", "geom_point", "plaque", "ind_infraction",
                      "province_plaque", "no_techno", "techno")


def conform_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed B raw row cleaned and typed, local times turned into instants."""
    out = conform_b(read_table(spark, data_dir, "feed_b_raw"))
    return out.select("src_file", "src_line", "sk_d_vehicule", "horodatage_lecture", "date_lecture",
                      "heure_lecture", "latitude", "longitude", "geom_point", "plaque", "no_techno",
                      "techno", "cote_lecture")


def day_run_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal local read dates in feed A delivery order."""
    rows = conform_a(read_table(spark, data_dir, "feed_a_raw")).filter(F.col("TimestampUtc").isNotNull())
    return loading.number_day_runs(rows.select("src_file", "src_line", "date_lecture")).select(
        "src_file", "src_line", "date_lecture", "no_jour_lecture")


def ingest_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would a feed A load run, stop on empty input, or stop with nothing new?"""
    mark = loading.mark_utc_wall(read_table(spark, data_dir, "plate_reads"), FEED_A_NAME)
    return loading.batch_status(read_table(spark, data_dir, "feed_a_raw"), mark)


def ingest_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed A reads newer than the feed's mark; returns the appended rows."""
    table = warehouse_from(spark, data_dir)
    raw = read_table(spark, data_dir, "feed_a_raw")
    result = loading.load_feed_a(raw, conform_a(raw), table)
    log.info("feed A: %s, %d rows, %d new", result.status, result.raw_rows, result.new_rows)
    if result.appended is None:
        return spark.createDataFrame([], schemas.READS)
    return result.appended


def load_feed_a_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered feed A CSV files in one job: read, clean, keep what is new, append.

    The files' rows are landed once; everything after that reads the landed copy.
    Returns the appended rows.
    """
    table = warehouse_from(spark, data_dir)
    landed = new_work_path(spark, "landed_feed_a")
    land_csv_texts(read_table(spark, data_dir, "feed_a_files"), schemas.FEED_A_CSV).write.parquet(landed)
    raw = spark.read.parquet(landed)
    result = loading.load_feed_a(raw, conform_a(raw), table)
    log.info("feed A files: %s, %d rows, %d new", result.status, result.raw_rows, result.new_rows)
    return spark.createDataFrame([], schemas.READS) if result.appended is None else result.appended


def load_feed_a_folder(table: VersionedTable, folder: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Load the CSV files directly in ``folder`` into ``table`` and report each file's outcome.

    A file is ``skipped``, unread but for its first data row, if that row's local
    time lies before the mark; ``empty`` without a data row; else ``read``.
    ``appended`` counts the reads it added. A rerun finds the mark past them and adds none.
    """
    spark = table.spark
    mark, _ = loading.load_state(table, FEED_A_NAME, tz)
    mark_local = F.convert_timezone(F.lit("UTC"), F.lit(tz), tfn.ntz_literal(mark))
    starts, landed = new_work_path(spark, "feed_a_starts"), new_work_path(spark, "landed_feed_a")
    csv_files(spark, folder).write.parquet(starts)
    files = spark.read.parquet(starts)
    first = land_csv_texts(files, T.StructType([schemas.FEED_A_CSV["TimestampLocal"]])).select("src_file", "TimestampLocal")
    files = files.join(first.withColumn("_row", F.lit(True)), "src_file", "left").select("path", "src_file", F.when(
        F.col("_row").isNull(), "empty").when(F.col("TimestampLocal") < mark_local, "skipped").otherwise("read").alias("outcome"))
    kept = [r.path for r in files.filter("outcome = 'read'").select("path").collect()]
    if not kept:
        log.info("feed A folder: %s", "nothing new" if files.filter("outcome = 'skipped'").count() else "no input")
        return files.select("src_file", "outcome", F.lit(0).cast("long").alias("appended"))
    bodies = spark.read.text(kept, wholetext=True).select(F.col("_metadata.file_name").alias("src_file"), F.col("value").alias("body"))
    land_csv_texts(bodies, schemas.FEED_A_CSV).write.parquet(landed)
    raw = spark.read.parquet(landed)
    result = loading.load_feed_a(raw, conform_a(raw), table, tz)
    log.info("feed A folder: %s, %d rows, %d new", result.status, result.raw_rows, result.new_rows)
    added = raw.filter(F.col("TimestampUtc") > tfn.ntz_literal(mark)).groupBy("src_file").agg(F.count("*").alias("appended"))
    return files.join(added, "src_file", "left").select("src_file", "outcome", F.coalesce("appended", F.lit(0)).alias("appended"))


def ingest_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every storable feed B read; rows without time or plate go to quarantine."""
    table = warehouse_from(spark, data_dir)
    conformed = conform_b(read_table(spark, data_dir, "feed_b_raw"))
    stored = loading.load_feed_b(conformed, table, new_work_path(spark, "feed_b_quarantine"))
    if stored is None:
        return spark.createDataFrame([], schemas.READS)
    return stored


def reload_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every feed A row by a full reload of the feed A files, in one new version."""
    table = warehouse_from(spark, data_dir)
    stored = table.read()
    kept = stored.filter(F.col("techno") != F.lit(FEED_A_NAME))
    base_id = loading.max_id(kept, "sk_f_lect")
    reloaded = conform_a(read_table(spark, data_dir, "feed_a_raw")).filter(F.col("TimestampUtc").isNotNull())
    reloaded = loading.with_load_ids(loading.number_day_runs(reloaded, index_col="_load_index"), base_id)
    table.replace(kept.unionByName(reloaded.select(*schemas.READS_COLUMNS)))
    return table.read()


def latest_read_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-water mark of each feed."""
    return loading.marks(read_table(spark, data_dir, "plate_reads"))


def latest_read_row_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored row of each feed (ties: highest id)."""
    reads = read_table(spark, data_dir, "plate_reads")
    row = F.struct(*[F.col(c) for c in schemas.READS_COLUMNS])
    latest = reads.groupBy("techno").agg(
        F.max_by(row, F.struct("horodatage_lecture", "sk_f_lect")).alias("r"))
    return latest.select(*[F.col("r")[c].alias(c) for c in schemas.READS_COLUMNS])


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed A file: size, time span, and whether the first-row rule skips it."""
    raw = read_table(spark, data_dir, "feed_a_raw")
    mark_text = loading.mark_utc_wall(read_table(spark, data_dir, "plate_reads"), FEED_A_NAME)
    mark_local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TZ), tfn.ntz_literal(mark_text))
    files = raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("TimestampLocal", "src_line").alias("first_local"),
        F.min("TimestampUtc").alias("min_utc"),
        F.max("TimestampUtc").alias("max_utc"),
        F.count_if(F.col("TimestampUtc") > tfn.ntz_literal(mark_text)).alias("new_rows"),
    )
    return files.select(
        "src_file", "rows", "first_local", "min_utc", "max_utc", mark_local.alias("mark_local"),
        F.coalesce(F.col("first_local") < mark_local, F.lit(False)).alias("skipped"), "new_rows")


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A rows delivered in a file dated after the read's own local date."""
    raw = read_table(spark, data_dir, "feed_a_raw").filter(F.col("TimestampUtc").isNotNull())
    prefix = F.substring("src_file", 1, 10)
    file_date = F.when(prefix.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(prefix, "yyyy-MM-dd"))
    read_date = tfn.wall_date(F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TZ), F.col("TimestampUtc")))
    out = raw.select("src_file", "src_line", file_date.alias("file_date"), read_date.alias("read_date"))
    return (out.filter(F.col("read_date") < F.col("file_date"))
            .withColumn("days_late", F.datediff("file_date", "read_date").cast("int")))


def late_rows_lost_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A rows at or before the mark that the warehouse does not hold."""
    reads = read_table(spark, data_dir, "plate_reads")
    mark_text = loading.mark_utc_wall(reads, FEED_A_NAME)
    raw = read_table(spark, data_dir, "feed_a_raw")
    old = raw.filter(F.col("TimestampUtc") <= tfn.ntz_literal(mark_text)).select(
        "src_file", "src_line", "PatrollerId", "TimestampUtc", "LicensePlate",
        vehicle_or_missing(F.col("PatrollerId")).alias("sk_d_vehicule"),
        tfn.utc_wall_to_instant(F.col("TimestampUtc")).alias("horodatage_lecture"),
        clean_plate(F.col("LicensePlate")).alias("plaque"))
    # Only warehouse dates that the old raw rows can fall on need to be compared.
    span = old.agg(F.min("TimestampUtc").alias("lo"), F.max("TimestampUtc").alias("hi")).first()
    stored = reads.filter(F.col("techno") == F.lit(FEED_A_NAME))
    if span["lo"] is not None:
        lo = F.date_sub(F.to_date(tfn.ntz_literal(str(span["lo"]))), 1)
        hi = F.date_add(F.to_date(tfn.ntz_literal(str(span["hi"]))), 1)
        stored = stored.filter(F.col("date_lecture").between(lo, hi))
    stored = stored.select("sk_d_vehicule", "horodatage_lecture", "plaque").distinct()
    lost = old.join(stored, ["sk_d_vehicule", "horodatage_lecture", "plaque"], "left_anti")
    return lost.select("src_file", "src_line", "PatrollerId", "TimestampUtc", "LicensePlate")


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of feed A files with the same multiset of rows under different names."""
    raw = read_table(spark, data_dir, "feed_a_raw")
    content = [c for c in raw.columns if c not in ("src_file", "src_line")]
    rows = raw.groupBy("src_file", *content).agg(F.count(F.lit(1)).alias("mult"))
    h1 = F.xxhash64(*[F.col(c) for c in content], F.col("mult"))
    h2 = F.hash(*[F.col(c) for c in content], F.col("mult"))
    prints = rows.groupBy("src_file").agg(
        F.sum("mult").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"), F.sum(h2.cast("decimal(38,0)")).alias("s2"))
    a, b = prints.alias("a"), prints.alias("b")
    pairs = a.join(b, [F.col("a.rows") == F.col("b.rows"), F.col("a.distinct_rows") == F.col("b.distinct_rows"),
                       F.col("a.s1") == F.col("b.s1"), F.col("a.s2") == F.col("b.s2"),
                       F.col("a.src_file") < F.col("b.src_file")]).select(
        F.col("a.src_file").alias("file_a"), F.col("b.src_file").alias("file_b"),
        F.col("a.rows").alias("rows"), F.col("a.distinct_rows").alias("distinct_rows"))
    # Confirm fingerprint matches exactly: every distinct row of file_a must occur
    # in file_b with the same multiplicity.
    ra = rows.withColumnRenamed("src_file", "file_a")
    rb = rows.withColumnRenamed("src_file", "file_b").withColumnRenamed("mult", "mult_b")
    for c in content:
        rb = rb.withColumnRenamed(c, "b_" + c)
    left = pairs.select("file_a", "file_b").join(ra, "file_a")
    cond = [F.col("file_b") == F.col("rb_file")] + [F.col(c).eqNullSafe(F.col("b_" + c)) for c in content]
    matched = left.join(rb.withColumnRenamed("file_b", "rb_file"), cond).filter(F.col("mult") == F.col("mult_b"))
    same = matched.groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("matched"))
    return (pairs.join(same, ["file_a", "file_b"])
            .filter(F.col("matched") == F.col("distinct_rows"))
            .select("file_a", "file_b", F.col("rows").cast("long")))


def feed_b_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed B rows the warehouse cannot store (no read time or no plate), with the reason."""
    rows = loading.feed_b_quarantine(conform_b(read_table(spark, data_dir, "feed_b_raw")))
    reason = (F.when(F.col("horodatage_lecture").isNull() & F.col("plaque").isNull(), F.lit("no time and no plate"))
              .when(F.col("horodatage_lecture").isNull(), F.lit("no time")).otherwise(F.lit("no plate")))
    return rows.select("src_file", "src_line", reason.alias("reason"))
