"""Selecting the reads of plate studies.

A study *request* is one (project, request number) with a list of inclusive
local date ranges; repeated study rows pool their ranges. Ranges are expanded
to distinct (request, date) rows, so overlapping ranges never duplicate a
read and inverted, half-open or empty ranges match nothing. The expanded
table has one row per request-day, which is bounded by the calendar rather
than by the reads, so it is broadcast when its measured size allows and
joined with a shuffle otherwise. Its date span is also pushed to the reads
scan as a literal range for partition and row-group pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscan.settings import BROADCAST_LIMIT_BYTES

REQUEST = ["id_projet", "no_demande"]
_BYTES_PER_REQUEST_DAY = 64


def requests(studies: DataFrame) -> DataFrame:
    """Distinct study requests."""
    return studies.select(*REQUEST).distinct()


def request_dates(studies: DataFrame) -> DataFrame:
    """Distinct (id_projet, no_demande, date_lecture) covered by a request's ranges."""
    ranges = studies.select(*REQUEST, F.explode("dates_collecte").alias("r")).select(
        *REQUEST, F.col("r")["from"].alias("d_from"), F.col("r")["to"].alias("d_to"))
    valid = ranges.filter(F.col("d_from").isNotNull() & F.col("d_to").isNotNull()
                          & (F.col("d_from") <= F.col("d_to")))
    days = valid.select(*REQUEST, F.explode(F.sequence("d_from", "d_to")).alias("date_lecture"))
    return days.distinct()


def request_reads(reads: DataFrame, studies: DataFrame) -> DataFrame:
    """Reads of every request (a read appears once per request whose ranges hold its date)."""
    dates = request_dates(studies)
    stats = dates.agg(F.count(F.lit(1)).alias("n"), F.min("date_lecture").alias("lo"),
                      F.max("date_lecture").alias("hi")).first()
    if not stats["n"]:
        empty = reads.limit(0)
        return empty.select(*empty.columns, F.lit(None).cast("int").alias("id_projet"),
                            F.lit(None).cast("string").alias("no_demande"))
    pruned = reads.filter(F.col("date_lecture").between(F.lit(stats["lo"]), F.lit(stats["hi"])))
    if stats["n"] * _BYTES_PER_REQUEST_DAY <= BROADCAST_LIMIT_BYTES:
        dates = F.broadcast(dates)
    return pruned.join(dates, "date_lecture")


def request_plates(reads: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct plates seen by each request (exact text, sentinel included)."""
    return request_reads(reads, studies).select(*REQUEST, "plaque").distinct()


def new_plates(reads: DataFrame, studies: DataFrame, registry: DataFrame) -> DataFrame:
    """Plates of each request that its project has not registered."""
    known = registry.select("id_projet", "plaque").distinct()
    return request_plates(reads, studies).join(known, ["id_projet", "plaque"], "left_anti").select(
        *REQUEST, "plaque")
