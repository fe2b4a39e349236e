"""Road jobs: staging centrelines, projecting, matching reads to roads, laps and
side-of-street analysis and correction."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbscan import schemas
from curbscan.functions import time as tfn
from curbscan.functions.clean import make_point, point_wkt, round_coordinate, wkt_point_x, wkt_point_y
from curbscan.operators import laps as lapops
from curbscan.operators.cars import separate_cars
from curbscan.operators.roads import (ConflictingRoads, nearest_road, read_points, reads_near_roads,
                                      stage_roads as split_roads, usable_roads)
from curbscan.operators.swaps import mirror, strongest_spans, swap_windows, window_reads
from curbscan.session import new_work_path
from curbscan.settings import LOCAL_TZ, NEAR_ROAD_M, PLATE_SENTINEL, SHARED_VEHICLES
from curbscan.sources import fs
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import VersionedTable, roads_table

log = logging.getLogger(__name__)

ROADS_TABLE_SETTING = "curbscan.roads.path"
_READ_KEY = ["date_lecture", "sk_f_lect"]
_POSITION = ["latitude", "longitude", "geom_point"]


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plate_reads")


def _roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


# -- roads ------------------------------------------------------------------

def stage_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the roads table by the normalised delivered roads (one row per segment) and return it.

    The table is the one named by the session setting ``curbscan.roads.path``, else
    a new one. Rows without geometry are quarantined; a segment id with
    conflicting rows stops the job before anything replaces the table.
    """
    staged, quarantine, conflicts = split_roads(_roads(spark, data_dir))
    run = new_work_path(spark, "roads")
    conflicts.write.mode("errorifexists").parquet(run + "_conflicts")
    bad = spark.read.parquet(run + "_conflicts").count()
    if bad:
        raise ConflictingRoads(f"{bad} segments have conflicting rows; see {run}_conflicts")
    quarantine.write.mode("errorifexists").parquet(run + "_quarantine")
    table = roads_table(spark, spark.conf.get(ROADS_TABLE_SETTING, None) or run)
    table.replace(staged)
    return table.read()


def reproject_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road's vertices in EPSG:32188 metres, same order."""
    from curbscan.operators.roads import metric_vertices
    v = metric_vertices(usable_roads(_roads(spark, data_dir)))
    return v.groupBy("segment", "gid").agg(
        F.array_sort(F.collect_list(F.struct("i", "x_m", "y_m"))).alias("vs")).select(
        "segment", F.transform("vs", lambda p: F.struct(p["x_m"].alias("x"), p["y_m"].alias("y"))).alias("geometry_m"))


def road_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of roads sharing an end vertex (exact coordinates)."""
    from curbscan.operators.network import end_vertex_links
    return end_vertex_links(usable_roads(_roads(spark, data_dir)))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of roads linked at shared end vertices."""
    from curbscan.operators.network import connected_components, end_vertex_links
    roads = usable_roads(_roads(spark, data_dir))
    return connected_components(roads.select("segment").distinct(), end_vertex_links(roads))


# -- reads against roads ----------------------------------------------------

def reproject_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read with a position, in EPSG:32188 metres."""
    return read_points(_reads(spark, data_dir)).select("sk_f_lect", "x_m", "y_m")


def separate_shared_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car behind every read whose vehicle id stands for several cars."""
    shared = _reads(spark, data_dir).filter(F.col("sk_d_vehicule").isin(*SHARED_VEHICLES))
    return separate_cars(read_points(shared))


def reads_as_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read's point as WKT and parsed back."""
    out = _reads(spark, data_dir).select("sk_f_lect", point_wkt(F.col("longitude"), F.col("latitude")).alias("wkt"))
    return out.select("sk_f_lect", "wkt", wkt_point_x(F.col("wkt")).alias("x"), wkt_point_y(F.col("wkt")).alias("y"))


def linear_reference_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read's nearest road, distance and position along it (metres)."""
    located = nearest_road(read_points(_reads(spark, data_dir)), usable_roads(_roads(spark, data_dir)))
    located = located.filter(F.col("road").isNotNull())
    frac = F.when(F.col("road.total") > 0, F.col("road.pos") / F.col("road.total")).otherwise(F.lit(0.0))
    return located.select("sk_f_lect", F.col("road.segment").alias("segment"), F.col("road.d").alias("distance_m"),
                          frac.alias("fraction"), F.col("road.pos").alias("position_m"))


def reads_near_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads within 10 m of their nearest road."""
    near = reads_near_roads(_reads(spark, data_dir), _roads(spark, data_dir))
    return near.select("sk_f_lect", F.col("road.segment").alias("segment"), F.col("road.d").alias("distance_m"))


def reads_off_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads without a usable position or farther than 10 m from every road."""
    reads = _reads(spark, data_dir)
    no_pos = reads.filter(F.col("latitude") == 0).select(
        "sk_f_lect", F.lit("no position").alias("reason"), F.lit(None).cast("double").alias("distance_m"))
    located = nearest_road(read_points(reads), usable_roads(_roads(spark, data_dir)))
    far = located.filter(F.col("road").isNull() | (F.col("road.d") > F.lit(NEAR_ROAD_M))).select(
        "sk_f_lect", F.lit("far from road").alias("reason"), F.col("road.d").alias("distance_m"))
    return no_pos.unionByName(far)


def _matched(spark: SparkSession, data_dir: str, vehicles: DataFrame | None = None,
             shared: bool = True) -> DataFrame:
    """Reads within 10 m of a road, of the given ``vehicles`` only (default: all).

    Without ``shared``, reads under ids that stand for several cars are left out.
    """
    reads = _reads(spark, data_dir)
    if not shared:
        reads = reads.filter(~F.col("sk_d_vehicule").isin(*SHARED_VEHICLES))
    if vehicles is not None:
        reads = reads.join(vehicles, "sk_d_vehicule", "left_semi")
    near = reads_near_roads(reads, _roads(spark, data_dir))
    return near.select("sk_f_lect", "sk_d_vehicule", "horodatage_lecture", "date_lecture", "plaque",
                       "ind_infraction", F.col("road.segment").alias("segment"),
                       F.col("road.pos").alias("position_m"), F.col("road.side").alias("side"))


def infractions_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and infraction reads per road among reads within 10 m."""
    return _matched(spark, data_dir).groupBy("segment").agg(
        F.count(F.lit(1)).alias("reads"), F.count_if(F.col("ind_infraction") == 1).alias("infractions")
    ).withColumn("infraction_share", F.col("infractions") / F.col("reads"))


def approx_segment_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct plates per road among reads within 10 m.

    The sketches stay as small as the plates they have seen, so roads with few
    reads cost little to shuffle.
    """
    plate = F.when(F.col("plaque") != F.lit(PLATE_SENTINEL), F.col("plaque"))
    return _matched(spark, data_dir).groupBy("segment").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(plate, 14)).cast("double").alias("plates_est"))


def _laps(spark: SparkSession, data_dir: str, vehicles: DataFrame | None = None) -> DataFrame:
    """Numbered lap reads.

    Numbering reads its input twice, so the matched reads are persisted: roads
    are searched once.
    """
    return lapops.number_laps(_matched(spark, data_dir, vehicles).persist())


def segment_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap read with its lap number, lap start and lap id."""
    return lapops.lap_reads(_laps(spark, data_dir)).select(
        "sk_f_lect", "sk_d_vehicule", "segment", "tour", "horodatage_tour", "id_tour")


def lap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and travel direction of every lap."""
    return lapops.lap_summary(_laps(spark, data_dir)).select(*lapops.LAP, "reads", "direction")


def segment_lap_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plates read on every lap."""
    return lapops.lap_summary(_laps(spark, data_dir)).select(*lapops.LAP, "lap_start", "reads", "plates")


def segment_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road and date: laps, reads and vehicles."""
    return lapops.pass_counts(lapops.lap_summary(_laps(spark, data_dir)))


def plate_stays_on_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated parking stays: runs of consecutive laps of a road that read a plate."""
    laps = _laps(spark, data_dir).persist()
    return lapops.plate_stays(laps, lapops.lap_summary(laps))


def side_share_by_vehicle_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of each vehicle's reads on the right of its travel direction."""
    laps = _laps(spark, data_dir).persist()
    counted = lapops.right_of_travel(laps, lapops.lap_summary(laps))
    return counted.groupBy("sk_d_vehicule", lapops.week_start(F.col("date_lecture")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("reads"), F.sum("right").cast("long").alias("right_reads")
    ).withColumn("right_share", F.col("right_reads") / F.col("reads"))


def swap_window_side_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-of-travel share of each swapped vehicle inside versus outside its window."""
    swaps = read_table(spark, data_dir, "side_swaps")
    windows = swap_windows(swaps)
    # Laps belong to one vehicle, so the other vehicles' reads are never matched to roads.
    laps = _laps(spark, data_dir, windows.select("sk_d_vehicule")).persist()
    counted = lapops.right_of_travel(laps, lapops.lap_summary(laps))
    counted = counted.withColumn("local_time", tfn.instant_to_local_wall(F.col("horodatage_lecture"), LOCAL_TZ))
    flagged = counted.join(windows, "sk_d_vehicule").withColumn(
        "inside", (F.col("local_time") > F.col("swap_after")) & (F.col("local_time") < F.col("swap_before")))
    agg = flagged.groupBy("sk_d_vehicule", "swap_after").agg(
        F.count_if("inside").alias("inside_reads"), F.sum(F.when(F.col("inside"), F.col("right"))).alias("in_r"),
        F.count_if(~F.col("inside")).alias("outside_reads"), F.sum(F.when(~F.col("inside"), F.col("right"))).alias("out_r"))
    out = windows.select("sk_d_vehicule", "swap_after").distinct().join(agg, ["sk_d_vehicule", "swap_after"], "left")

    def share(n: str, r: str):
        return F.when(F.col(n) > 0, F.col(r) / F.col(n))

    return out.select(
        "sk_d_vehicule", "swap_after",
        F.coalesce(F.col("inside_reads"), F.lit(0)).alias("inside_reads"), share("inside_reads", "in_r").alias("inside_right_share"),
        F.coalesce(F.col("outside_reads"), F.lit(0)).alias("outside_reads"), share("outside_reads", "out_r").alias("outside_right_share"))


def find_swap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle's cameras were most likely swapped, judged by its reads alone.

    Cameras read mostly on the right of travel, so the span in which reads on the
    left exceed those on the right by most is the likeliest window; its counts
    inside and outside tell how clear it is.
    """
    laps = lapops.number_laps(_matched(spark, data_dir, shared=False).persist()).persist()
    counted = lapops.right_of_travel(laps, lapops.lap_summary(laps))
    return strongest_spans(counted.withColumn("left", 1 - F.col("right")))


# -- side-of-street correction ----------------------------------------------

def mirrored_reads(reads: DataFrame, roads_raw: DataFrame, side_swaps: DataFrame) -> DataFrame:
    """Swapped-window reads within 10 m of a road, mirrored across it (one row per read)."""
    in_window = window_reads(reads, side_swaps).select(*reads.columns).dropDuplicates(["sk_f_lect"])
    near = reads_near_roads(in_window, roads_raw)
    return mirror(near).select(*_READ_KEY, F.col("road.segment").alias("segment"), "longitude_new", "latitude_new")


def mirror_reads_across_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swapped-window reads mirrored across their nearest road."""
    return mirrored_reads(_reads(spark, data_dir), _roads(spark, data_dir), read_table(spark, data_dir, "side_swaps")
                          ).drop("date_lecture")


def corrected_rows(reads: DataFrame, corrections: DataFrame) -> DataFrame:
    """Reads with corrected positions where a correction exists, others unchanged."""
    c = corrections.select("sk_f_lect", round_coordinate(F.col("latitude_new")).alias("_lat"),
                           round_coordinate(F.col("longitude_new")).alias("_lon"))
    joined = reads.join(c, "sk_f_lect", "left")
    hit = F.col("_lat").isNotNull()
    lat = F.when(hit, F.col("_lat")).otherwise(F.col("latitude"))
    lon = F.when(hit, F.col("_lon")).otherwise(F.col("longitude"))
    geom = F.when(hit, make_point(F.col("_lon"), F.col("_lat"))).otherwise(F.col("geom_point"))
    return joined.withColumn("latitude", lat).withColumn("longitude", lon).withColumn(
        "geom_point", geom).select(*schemas.READS_COLUMNS)


def _positions_path(table: VersionedTable) -> str:
    return os.path.join(table.path, "positions", os.path.basename(table.location()))


def delivered_positions(table: VersionedTable) -> DataFrame:
    """Date, id and delivered position of every read of the table's current version corrected so far."""
    schema = T.StructType([schemas.READS[c] for c in _READ_KEY + _POSITION])
    path = _positions_path(table)
    if not fs.exists(table.spark, path):
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).parquet(path)


def uncorrected_reads(table: VersionedTable) -> DataFrame:
    """The table's reads, each at the position it was delivered with."""
    saved = delivered_positions(table).select(
        *_READ_KEY, F.lit(True).alias("_moved"), *[F.col(c).alias(f"_{c}") for c in _POSITION])
    position = {c: F.when(F.col("_moved"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in _POSITION}
    return table.read().join(saved, _READ_KEY, "left").select(*[position.get(c, c) for c in schemas.READS_COLUMNS])


def write_corrections(table: VersionedTable, corrections: DataFrame, original: DataFrame | None = None,
                      replaced: DataFrame | None = None) -> None:
    """Rewrite the dates touched by ``corrections`` (date_lecture, sk_f_lect, longitude_new, latitude_new).

    Corrections replace earlier ones and never stack, as all start from the
    delivered positions. Those are kept beside the table before its rows change,
    so a stopped run can be repeated. All dates then change together.

    ``original`` holds the reads at their delivered positions, by default those of
    the table. If it differs from them on further dates, ``replaced`` names these (date_lecture).
    """
    original, saved = uncorrected_reads(table) if original is None else original, delivered_positions(table)
    dates = corrections.select("date_lecture").union(saved.select("date_lecture"))
    dates = (dates if replaced is None else dates.union(replaced.select("date_lecture"))).distinct().persist()
    # One row per date, so small enough for every executor and for the commit.
    affected = original.join(F.broadcast(dates), "date_lecture", "left_semi")
    folder = table.stage_partitions(corrected_rows(affected, corrections))
    (affected.select(*_READ_KEY, *_POSITION).join(corrections, _READ_KEY, "left_semi")
     .join(saved, _READ_KEY, "left_anti").dropDuplicates(_READ_KEY)
     .write.mode("append").parquet(_positions_path(table)))
    table.switch_partitions(folder, [str(r.date_lecture) for r in dates.collect()])


def apply_corrections(table: VersionedTable, roads_raw: DataFrame, side_swaps: DataFrame, staging: str) -> int:
    """Mirror swapped-window reads across their nearest road and rewrite the affected dates.

    Works on the reads the table holds now, at their delivered positions, so
    reads loaded or reloaded since the last run are corrected too and running
    the job again never mirrors a read twice. Returns the number of
    swapped-window reads left unchanged for lack of a road within 10 m.
    """
    original = uncorrected_reads(table)
    mirrored_reads(original, roads_raw, side_swaps).write.mode("errorifexists").parquet(staging + "/corrections")
    corrections = table.spark.read.parquet(staging + "/corrections")
    in_window = window_reads(original, side_swaps).select("sk_f_lect").distinct()
    unchanged = in_window.join(corrections, "sk_f_lect", "left_anti").count()
    write_corrections(table, corrections)
    log.info("swapped-window reads left unchanged for lack of a road: %d", unchanged)
    return unchanged


def apply_position_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the reads warehouse with mirrored positions for swapped-window reads."""
    from curbscan.plans.feeds import warehouse_from
    table = warehouse_from(spark, data_dir)
    apply_corrections(table, _roads(spark, data_dir), read_table(spark, data_dir, "side_swaps"),
                      staging=new_work_path(spark, "corrections"))
    return table.read()


def study_area_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex hull of all valid read positions in each correction window."""
    from curbscan.operators.hull import window_hulls
    return window_hulls(_reads(spark, data_dir), read_table(spark, data_dir, "side_swaps"))


def road_records_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road attribute records flattened from the landed open-data responses.

    Unreadable bodies and all failed fetches, with their error message, are
    written to tables of their own before the records are returned.
    """
    from curbscan.sources import open_data
    pages = read_table(spark, data_dir, "open_data_pages")
    parsed = open_data.parse_pages(pages)
    open_data.unreadable_pages(parsed).write.mode("errorifexists").parquet(new_work_path(spark, "pages_quarantine"))
    failed = new_work_path(spark, "failed_fetches")
    open_data.failed_fetches(parsed).write.mode("errorifexists").parquet(failed)
    log.warning("%d fetches failed; see %s", spark.read.parquet(failed).count(), failed)
    return open_data.road_records(pages)
