"""Laps on road segments, kept up to date as reads arrive in any order.

Reads of one vehicle on one segment that fall into the same slot of the clock, as
long as the lap gap, always belong to one lap. Each micro-batch therefore only
adds up its reads by slot and stores these sums once; nothing stored is read or
rewritten. Whoever wants the laps, while the stream runs or after it, merges the
stored slots: a late read then opens, extends or joins laps by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscan.operators.laps import LAP
from curbscan.operators.roads import reads_near_roads
from curbscan.operators.sequence import ordered_groups
from curbscan.settings import LAP_GAP_S, PLATE_SENTINEL
from curbscan.streaming.jobs import committed, write_batch_once

SLOTS = ("sk_d_vehicule string, segment long, slot long, first_us long, last_us long, reads long, "
         "plates array<string>")
_HOUR_US = 3_600_000_000


def lap_slots(reads: DataFrame, roads: DataFrame, gap_s: int = LAP_GAP_S) -> DataFrame:
    """Reads near a road, added up by vehicle, segment and slot of ``gap_s`` seconds."""
    us = F.unix_micros("horodatage_lecture")
    near = reads_near_roads(reads, roads).select(
        "sk_d_vehicule", F.col("road.segment").cast("long").alias("segment"), us.alias("us"), "plaque",
        F.floor(us / F.lit(gap_s * 1_000_000)).alias("slot"))
    return near.groupBy("sk_d_vehicule", "segment", "slot").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("reads"),
        F.collect_set(F.when(F.col("plaque") != PLATE_SENTINEL, F.col("plaque"))).alias("plates"))


def laps_so_far(spark: SparkSession, out_dir: str, gap_s: int = LAP_GAP_S) -> DataFrame:
    """The laps of all reads that have arrived, at any time during the stream or after it."""
    done = list(committed(spark, out_dir).values())
    stored = spark.read.schema(SLOTS).parquet(*done) if done else spark.createDataFrame([], SLOTS)
    slots = stored.groupBy("sk_d_vehicule", "segment", "slot").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("reads").alias("reads"),
        F.array_distinct(F.flatten(F.collect_list("plates"))).alias("plates"))
    laps = ordered_groups(
        slots, keys=["sk_d_vehicule", "segment"], bucket=F.floor(F.col("first_us") / F.lit(_HOUR_US)),
        order=["slot"], carry=["first_us", "last_us"],
        starts=lambda prev, cur: cur["first_us"] - prev["last_us"] > F.lit(gap_s * 1_000_000), group_col="tour")
    # One row per plate of a slot; the slot's reads count on the first of them.
    plates = laps.select(*LAP, "first_us", "last_us", "reads", F.posexplode_outer("plates").alias("n", "plate"))
    return plates.groupBy(*LAP).agg(
        F.timestamp_micros(F.min("first_us")).alias("horodatage_tour"),
        F.timestamp_micros(F.max("last_us")).alias("last_read"),
        F.sum(F.when(F.coalesce("n", F.lit(0)) == 0, F.col("reads")).otherwise(0)).alias("reads"),
        F.count_distinct("plate").alias("plates")).drop("tour")


def follow_laps(stream: DataFrame, roads: DataFrame, out_dir: str, checkpoint: str, gap_s: int = LAP_GAP_S,
                **trigger):
    """Start storing the slots of ``stream``; ``laps_so_far`` reads them.

    A replayed batch is stored once, so a restart neither loses reads nor counts
    any twice. ``trigger`` is passed on to the stream; by default it goes on until stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.sparkSession, lap_slots(batch, roads, gap_s), out_dir, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()
