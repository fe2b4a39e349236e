"""Study jobs: the reads, plates and registry requests of plate studies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscan import schemas
from curbscan.operators import loading
from curbscan.operators.sequence import dense_index, hash_bucket
from curbscan.operators.studies import REQUEST, new_plates, request_plates, request_reads, requests
from curbscan.session import new_work_path
from curbscan.settings import PLATE_SENTINEL
from curbscan.sources import fs
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import VersionedTable, registry_table

_STUDY_VIEW = {"id_point": "sk_f_lect", "uuid": "sk_d_vehicule", "time": "horodatage_lecture",
               "lat": "latitude", "lng": "longitude", "plaque": "plaque", "is_infraction": "ind_infraction"}


def _study_view() -> list:
    return [F.col(src).alias(name) for name, src in _STUDY_VIEW.items()]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "plate_reads"), read_table(spark, data_dir, "studies")


def study_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study view: every request's reads in the seven study columns."""
    reads, studies = _inputs(spark, data_dir)
    return request_reads(reads, studies).select(*REQUEST, *_study_view())


def study_reads_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study view rows numbered per request in (time, vehicle, id) order.

    Rows are numbered inside hourly buckets and the buckets are stitched by
    their counts, so a large request is never sorted in a single task.
    """
    reads, studies = _inputs(spark, data_dir)
    view = request_reads(reads, studies).select(*REQUEST, *_study_view())
    hour = F.floor(F.unix_micros("time") / F.lit(3_600_000_000))
    out = dense_index(view, order=["time", "uuid", "id_point"], bucket=hour, index_col="position",
                      keys=REQUEST)
    return out.withColumn("position", F.col("position").cast("int"))


def study_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plates seen in each request's date ranges."""
    reads, studies = _inputs(spark, data_dir)
    return request_plates(reads, studies)


def new_study_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates of each request not yet registered for its project (nothing is written)."""
    reads, studies = _inputs(spark, data_dir)
    return new_plates(reads, studies, read_table(spark, data_dir, "plate_registry"))


def registry_rows_for_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of each request's project restricted to the plates it saw."""
    reads, studies = _inputs(spark, data_dir)
    registry = read_table(spark, data_dir, "plate_registry")
    seen = request_plates(reads, studies)
    return seen.join(registry.select("id_projet", "plaque", "id_plaque"), ["id_projet", "plaque"]).select(
        *REQUEST, F.col("id_plaque").alias("champ2"), F.col("plaque").alias("NO_PLAQ"))


def plate_sightings_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and plate: reads, days, first and last sighting, infractions, vehicles."""
    reads, studies = _inputs(spark, data_dir)
    return request_reads(reads, studies).groupBy(*REQUEST, "plaque").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("date_lecture").alias("days"),
        F.min("horodatage_lecture").alias("first_seen"), F.max("horodatage_lecture").alias("last_seen"),
        F.count_if(F.col("ind_infraction") == 1).alias("infraction_reads"),
        F.count_distinct("sk_d_vehicule").alias("vehicles"))


def plate_origins_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each request's plates come from: municipality and postal area of their owners.

    A plate's origin is the newest answered registry row of the request's own
    project; plates without an answer form a group with NULL origin.
    """
    reads, studies = _inputs(spark, data_dir)
    seen = (request_reads(reads, studies).filter(F.col("plaque") != F.lit(PLATE_SENTINEL))
            .groupBy(*REQUEST, "plaque").agg(F.count(F.lit(1)).alias("n")))
    answers = (read_table(spark, data_dir, "plate_registry").filter(F.col("rta").isNotNull())
               .groupBy("id_projet", "plaque").agg(F.max_by(F.struct("municipalite", "rta"), "id_plaque").alias("o")))
    origins = seen.join(answers, ["id_projet", "plaque"], "left").groupBy(
        *REQUEST, F.col("o.municipalite").alias("municipalite"), F.col("o.rta").alias("rta")).agg(
        F.count(F.lit(1)).alias("plates"), F.sum("n").alias("reads"))
    total = F.sum("plates").over(Window.partitionBy(*REQUEST))
    return origins.withColumn("plate_share", F.col("plates") / total)


def repeat_plates_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates of each request seen on two or more local dates."""
    reads, studies = _inputs(spark, data_dir)
    days = (request_reads(reads, studies).filter(F.col("plaque") != F.lit(PLATE_SENTINEL))
            .select(*REQUEST, "plaque", "date_lecture").distinct())
    per_plate = days.groupBy(*REQUEST, "plaque").agg(
        F.count(F.lit(1)).alias("days"), F.array_sort(F.collect_list("date_lecture")).alias("dates"))
    return per_plate.filter(F.col("days") >= 2)


def province_mix_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and plate province: reads and distinct plates."""
    reads, studies = _inputs(spark, data_dir)
    return request_reads(reads, studies).groupBy(*REQUEST, "province_plaque").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("plaque").alias("plates"))


def study_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and local date: reads, plates, vehicles and plates new to the request."""
    reads, studies = _inputs(spark, data_dir)
    rr = request_reads(reads, studies)
    daily = rr.groupBy(*REQUEST, "date_lecture").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("plaque").alias("plates"),
        F.count_distinct("sk_d_vehicule").alias("vehicles"))
    first_day = (rr.groupBy(*REQUEST, "plaque").agg(F.min("date_lecture").alias("date_lecture"))
                 .groupBy(*REQUEST, "date_lecture").agg(F.count(F.lit(1)).alias("new_plates")))
    return daily.join(first_day, [*REQUEST, "date_lecture"], "left").select(
        *REQUEST, "date_lecture", "reads", "plates", "vehicles",
        F.coalesce(F.col("new_plates"), F.lit(0)).cast("long").alias("new_plates"))


def approx_distinct_plates_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct plates per request, for sizing registry requests."""
    reads, studies = _inputs(spark, data_dir)
    est = request_reads(reads, studies).groupBy(*REQUEST).agg(
        F.approx_count_distinct("plaque", 0.005).alias("plates_est"))
    return requests(studies).join(est, REQUEST, "left").select(
        *REQUEST, F.coalesce(F.col("plates_est"), F.lit(0)).cast("double").alias("plates_est"))


class DuplicateCandidates(ValueError):
    """A request's candidate plates repeat, so the registry would get duplicates."""


def _check_unregistered(new_rows: DataFrame, stored: DataFrame) -> None:
    """Stop if a row to be registered repeats another one or a stored plate of its project."""
    key = ["id_projet", "plaque"]
    twice = new_rows.groupBy(*key).count().filter("count > 1").select(*key)
    known = new_rows.select(*key).join(stored.select(*key), key, "left_semi")
    if not twice.unionByName(known).isEmpty():
        raise DuplicateCandidates("a plate would be registered twice for the same project")


def _undelivered(registry: VersionedTable) -> DataFrame | None:
    """Registered rows of a run that stopped before its request files appeared."""
    run = registry.read_state("request")
    if not run or not run["rows"] or fs.exists(registry.spark, run["export"]):
        return None
    rows = registry.spark.read.parquet(*run["rows"])
    return rows.join(registry.read(), ["id_projet", "plaque", "id_plaque"], "left_semi").select(*rows.columns)


def _write_request_files(rows: DataFrame, folder: str) -> None:
    """One CSV file per request in ``folder``, named ``<project>_<request>.csv``."""
    spark, parts = rows.sparkSession, folder + "_parts"
    (rows.select(F.col("plaque").alias("NO_PLAQ"), F.col("id_plaque").alias("champ2"), *REQUEST)
     .repartition(*REQUEST).write.mode("errorifexists").partitionBy(*REQUEST).option("header", "true").csv(parts))
    for project in fs.list_dirs(spark, parts):
        for request in fs.list_dirs(spark, os.path.join(parts, project)):
            source = os.path.join(parts, project, request)
            name = f"{project.split('=', 1)[1]}_{request.split('=', 1)[1]}.csv"
            for file in (f for f in fs.list_files(spark, source) if f.startswith("part-")):
                fs.rename(spark, os.path.join(source, file), os.path.join(folder, name))


def register_new_plates(reads: DataFrame, studies: DataFrame, registry: VersionedTable,
                        export_dir: str, staging_dir: str) -> DataFrame:
    """Register each request's new plates and write one request file per request.

    Requests are taken in (project, request number) order: a plate seen by
    several requests of a project is registered by the first. New ids are
    dense and above every stored id. The new rows are written once to
    ``staging_dir``; the request files and the registry append both read
    that copy, so they always agree.

    The run is recorded with the registry before the append and closed once its
    files stand in ``export_dir``. If it stops in between, the next run finds the
    record and writes the files of the plates already registered along with its
    own; if the append never happened, it registers them anew. Returns the rows
    whose files this run delivered. Without any, ``export_dir`` isn't made.
    """
    spark, stored = reads.sparkSession, registry.read()
    candidates = new_plates(reads, studies, stored)
    first = candidates.groupBy("id_projet", "plaque").agg(F.min("no_demande").alias("no_demande"))
    base = loading.max_id(stored, "id_plaque")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_index(first, order=["id_projet", "plaque"], bucket=hash_bucket(["id_projet", "plaque"], buckets),
                           index_col="_i")
    new_rows = numbered.select(
        "id_projet", "plaque", "no_demande", (F.lit(base) + F.col("_i")).cast("long").alias("id_plaque"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("rta", "string"), ("udl", "string"), ("plaque_est_valide", "boolean"), ("municipalite", "string"))])
    new_rows.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    _check_unregistered(staged, stored)
    late, parts = _undelivered(registry), [staging_dir]
    if late is not None:
        parts.append(staging_dir + "_late")
        late.write.mode("errorifexists").parquet(parts[1])
    delivered = spark.read.parquet(*parts)
    _write_request_files(delivered, staging_dir + "_files")
    registry.write_state("request", {"rows": parts, "export": export_dir})
    registry.append(staged.select(*schemas.REGISTRY_COLUMNS))
    if fs.exists(spark, staging_dir + "_files"):
        fs.rename(spark, staging_dir + "_files", export_dir)
    registry.write_state("request", {"rows": [], "export": export_dir})
    return delivered.select("id_projet", "plaque", "no_demande", "id_plaque", "rta", "udl",
                            "plaque_est_valide", "municipalite")


def plate_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every request's new plates and export the request files."""
    reads, studies = _inputs(spark, data_dir)
    registry = registry_table(spark, spark.conf.get("curbscan.registry.path", None)
                              or new_work_path(spark, "registry"))
    registry.create(read_table(spark, data_dir, "plate_registry"))
    run = new_work_path(spark, "plate_request")
    return register_new_plates(reads, studies, registry, export_dir=os.path.join(run, "request_files"),
                               staging_dir=os.path.join(run, "new_rows"))
