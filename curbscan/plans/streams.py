"""Streaming jobs over delivered tables, run to completion with checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbscan.session import new_work_path
from curbscan import schemas
from curbscan.sources.tables import read_table, table_path
from curbscan.streaming import jobs
from curbscan.streaming.laps import follow_laps, laps_so_far


def stream_vehicle_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle, per-date read counts maintained over the reads as a stream."""
    work = new_work_path(spark, "vehicle_day_counts")
    stream = jobs.read_stream(spark, table_path(data_dir, "plate_reads"), schemas.READS)
    return jobs.vehicle_day_counts(spark, stream, work + "/out", work + "/checkpoint")


def stream_new_plate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Once-only alerts for plates that no project has registered."""
    work = new_work_path(spark, "new_plate_alerts")
    stream = jobs.read_stream(spark, table_path(data_dir, "plate_reads"), schemas.READS)
    return jobs.new_plate_alerts(spark, stream, read_table(spark, data_dir, "plate_registry"),
                                 work + "/out", work + "/checkpoint")


def stream_segment_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's laps on each road segment, with reads and plates, from the reads as a stream."""
    work = new_work_path(spark, "segment_laps")
    stream = jobs.read_stream(spark, table_path(data_dir, "plate_reads"), schemas.READS)
    jobs.run_to_end(follow_laps(stream, read_table(spark, data_dir, "road_segments"), work + "/out",
                                work + "/checkpoint", availableNow=True))
    return laps_so_far(spark, work + "/out")
