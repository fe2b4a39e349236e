"""Warehouse and registry reports: activity, plate summaries, quality and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscan import schemas
from curbscan.functions import time as tfn
from curbscan.session import new_work_path
from curbscan.settings import LOCAL_TZ, PLATE_MAX_LEN, PLATE_SENTINEL
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import reads_table


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plate_reads")


def _real_plate():
    return F.when(F.col("plaque") != F.lit(PLATE_SENTINEL), F.col("plaque"))


def daily_vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and local date: reads, plates, infractions, first/last read, zero positions."""
    return _reads(spark, data_dir).groupBy("sk_d_vehicule", "date_lecture").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct(_real_plate()).alias("plates"),
        F.count_if(F.col("ind_infraction") == 1).alias("infractions"),
        F.min("horodatage_lecture").alias("first_read"), F.max("horodatage_lecture").alias("last_read"),
        F.count_if(F.col("latitude") == 0).alias("zero_position"))


def hourly_reads_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads, infractions and vehicles per feed, local date and hour."""
    return _reads(spark, data_dir).groupBy("techno", "date_lecture", "heure_lecture").agg(
        F.count(F.lit(1)).alias("reads"), F.count_if(F.col("ind_infraction") == 1).alias("infractions"),
        F.count_distinct("sk_d_vehicule").alias("vehicles"))


def top_plates_by_reads(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` plates read most often (ties by plate text)."""
    per_plate = (_reads(spark, data_dir).filter(F.col("plaque") != F.lit(PLATE_SENTINEL))
                 .groupBy("plaque").agg(F.count(F.lit(1)).alias("reads"),
                                        F.count_distinct("date_lecture").alias("days")))
    top = per_plate.orderBy(F.col("reads").desc(), F.col("plaque").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("reads").desc(), F.col("plaque").asc())))
    return ranked.select(F.col("rank").cast("int"), "plaque", "reads", "days")


def plate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime sightings of every plate."""
    return (_reads(spark, data_dir).filter(F.col("plaque") != F.lit(PLATE_SENTINEL))
            .groupBy("plaque").agg(
                F.count(F.lit(1)).alias("reads"), F.count_distinct("date_lecture").alias("days"),
                F.count_distinct("sk_d_vehicule").alias("vehicles"),
                F.min("horodatage_lecture").alias("first_seen"), F.max("horodatage_lecture").alias("last_seen"),
                F.array_sort(F.collect_set("province_plaque")).alias("provinces")))


def _copies(reads: DataFrame) -> DataFrame:
    """Groups of reads equal in every column but id and day run (NULL matches NULL)."""
    return reads.groupBy(*schemas.READS_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("sk_f_lect").alias("first_id"))


def duplicate_reads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more copies of one read."""
    groups = _reads(spark, data_dir).groupBy(*schemas.READS_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("sk_f_lect").alias("first_id"),
        F.array_sort(F.collect_list("sk_f_lect")).alias("ids"))
    return groups.filter(F.col("copies") >= 2).select(
        "first_id", "sk_d_vehicule", "horodatage_lecture", "plaque", "copies", "ids")


def deduplicate_reads(reads: DataFrame) -> DataFrame:
    """Keep the earliest loaded copy (smallest id) of every read."""
    row = F.struct(*[F.col(c) for c in schemas.READS_COLUMNS])
    kept = reads.groupBy(*schemas.READS_CONTENT).agg(F.min_by(row, F.col("sk_f_lect")).alias("r"))
    return kept.select(*[F.col("r")[c].alias(c) for c in schemas.READS_COLUMNS])


def dedupe_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reads warehouse without repeated copies and return it."""
    table = reads_table(spark, new_work_path(spark, "reads_dedup"))
    table.replace(deduplicate_reads(_reads(spark, data_dir)))
    return table.read()


def validation_report(reads: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Violation count of each warehouse rule (all nine rules always present)."""
    local = tfn.instant_to_local_wall(F.col("horodatage_lecture"), tz)
    any_null = None
    for c in schemas.READS_REQUIRED:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    point_bad = ~(F.col("geom_point.x").eqNullSafe(F.col("longitude").cast("double"))
                  & F.col("geom_point.y").eqNullSafe(F.col("latitude").cast("double")))
    local_bad = ~(F.col("date_lecture").eqNullSafe(tfn.wall_date(local))
                  & F.col("heure_lecture").eqNullSafe(tfn.wall_hour(local)))
    row_rules = reads.agg(
        F.count_if(any_null).alias("null_required"),
        F.count_if((F.col("latitude") == 0) | (F.col("longitude") == 0)).alias("zero_position"),
        F.count_if(F.coalesce(point_bad, F.lit(True))).alias("point_mismatch"),
        F.count_if(F.coalesce(local_bad, F.lit(True))).alias("local_mismatch"),
        F.count_if(F.col("plaque") == F.lit(PLATE_SENTINEL)).alias("plate_sentinel"),
        F.count_if((F.col("no_techno") == 0) & (F.length("plaque") > PLATE_MAX_LEN)).alias("plate_over_15"),
        F.count_if(F.col("ind_infraction").isNotNull() & ~F.col("ind_infraction").isin(0, 1)).alias("bad_infraction"),
    )
    repeated_id = (reads.groupBy("sk_f_lect").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") > 1).agg(F.sum("n").alias("v")))
    repeated_content = _copies(reads).agg(F.sum(F.col("copies") - 1).alias("v"))
    row_names = ["null_required", "zero_position", "point_mismatch", "local_mismatch",
                 "plate_sentinel", "plate_over_15", "bad_infraction"]
    stacked = row_rules.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in row_names]
    )).alias("s")).select("s.rule", "s.violations")

    def single(df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))

    return stacked.unionByName(single(repeated_id, "repeated_id")).unionByName(
        single(repeated_content, "repeated_content"))


def validate_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-by-rule violation counts of the reads warehouse."""
    return validation_report(_reads(spark, data_dir))


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(project, plate) pairs registered more than once."""
    reg = read_table(spark, data_dir, "plate_registry")
    return (reg.groupBy("id_projet", "plaque").agg(
        F.count(F.lit(1)).alias("registrations"), F.array_sort(F.collect_list("id_plaque")).alias("ids"))
        .filter(F.col("registrations") >= 2))


def registry_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: registered plates, looked-up rows and validity counts."""
    reg = read_table(spark, data_dir, "plate_registry")
    return reg.groupBy("id_projet").agg(
        F.count(F.lit(1)).alias("registered"), F.count_distinct("plaque").alias("plates"),
        F.count_if(F.col("rta").isNotNull()).alias("looked_up"),
        F.count_if(F.col("plaque_est_valide")).alias("valid"),
        F.count_if(~F.col("plaque_est_valide")).alias("invalid"))


def approx_distinct_plates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct plates per local date (sketch, about 1% error)."""
    return _reads(spark, data_dir).groupBy("date_lecture").agg(
        F.approx_count_distinct(_real_plate(), 0.01).cast("double").alias("plates_est"))


def approx_reads_per_plate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reads per plate."""
    qs = [0.5, 0.9, 0.99]
    per_plate = (_reads(spark, data_dir).filter(F.col("plaque") != F.lit(PLATE_SENTINEL))
                 .groupBy("plaque").agg(F.count(F.lit(1)).alias("n")))
    approx = per_plate.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return approx.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                                F.col("v").alias("value"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"),
        F.col("z.value").cast("double").alias("reads_per_plate"))


def vehicle_window_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads of each swapped-camera vehicle strictly inside its local-time window."""
    from curbscan.operators.swaps import window_reads
    return window_reads(_reads(spark, data_dir), read_table(spark, data_dir, "side_swaps")).select(
        "sk_f_lect", "sk_d_vehicule", "swap_after", "local_time")
