"""Swapped-camera windows: selecting and correcting the affected reads.

A side-swap row names a vehicle and a local wall-time window (both bounds
excluded) during which its left and right cameras were swapped, so its
plate positions lie on the wrong side of the street. The correction mirrors
each such read across its road centreline: with p the read and q its
closest point on the road (metres), the corrected point is 2q - p.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbscan.functions import geo
from curbscan.functions import time as tfn
from curbscan.settings import LOCAL_TZ

WINDOW = ["sk_d_vehicule", "swap_after", "swap_before"]


def swap_windows(side_swaps: DataFrame) -> DataFrame:
    """Distinct windows."""
    return side_swaps.select(*WINDOW).distinct()


def window_reads(reads: DataFrame, side_swaps: DataFrame, tz: str = LOCAL_TZ,
                 inclusive_end: bool = False) -> DataFrame:
    """(read, window) pairs where the read's vehicle and local time fall in the window.

    The windows' vehicles, at most the fleet, and their overall date span are
    pushed to the reads scan.
    """
    windows = swap_windows(side_swaps)
    span = windows.agg(F.to_date(F.min("swap_after")).alias("lo"), F.to_date(F.max("swap_before")).alias("hi"),
                       F.sort_array(F.collect_set("sk_d_vehicule")).alias("vehicles")).first()
    if span["lo"] is None or span["hi"] is None:
        return reads.limit(0).select(*reads.columns, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("swap_after", "timestamp_ntz"), ("swap_before", "timestamp_ntz"), ("local_time", "timestamp_ntz"))])
    pruned = reads.filter(F.col("sk_d_vehicule").isin(*span["vehicles"]) & F.col("date_lecture").between(
        F.date_sub(F.lit(span["lo"]), 1), F.date_add(F.lit(span["hi"]), 1)))
    local = pruned.withColumn("local_time", tfn.instant_to_local_wall(F.col("horodatage_lecture"), tz))
    upper = (F.col("local_time") <= F.col("swap_before")) if inclusive_end else (F.col("local_time") < F.col("swap_before"))
    return local.join(windows, "sk_d_vehicule").filter(
        (F.col("local_time") > F.col("swap_after")) & upper)


def mirror(located: DataFrame, road: str = "road") -> DataFrame:
    """Add ``longitude_new``, ``latitude_new``: the read mirrored across its road."""
    out = located.withColumn("_mx", F.lit(2.0) * F.col(f"{road}.qx") - F.col("x_m")).withColumn(
        "_my", F.lit(2.0) * F.col(f"{road}.qy") - F.col("y_m"))
    return geo.to_degrees(out, "_mx", "_my", "longitude_new", "latitude_new").drop("_mx", "_my")


_HOUR_US = 3_600_000_000


def strongest_spans(counted: DataFrame, hit: str = "left") -> DataFrame:
    """Per vehicle, the unbroken run of reads in which ``hit`` reads exceed the others by most.

    ``counted`` has sk_f_lect, sk_d_vehicule, horodatage_lecture and ``hit`` (1 or 0);
    reads are taken in (time, id) order. Ties go to the earliest start, then the
    earliest end. Vehicles without a hit have no row.

    A span's excess is the running total at its end less the lowest one before
    its start. Totals run inside one vehicle's hours; what an hour passes on (its
    total, its lowest and its highest point) is then combined over the hours, so no
    task holds more of a vehicle than one hour's reads and one row for each hour.
    """
    hour = ["sk_d_vehicule", "_hour"]
    order = ["horodatage_lecture", "sk_f_lect"]
    rows = counted.withColumn("_hour", F.floor(F.unix_micros("horodatage_lecture") / F.lit(_HOUR_US))).withColumn(
        "_step", F.when(F.col(hit) == 1, F.lit(1)).otherwise(F.lit(-1)).cast("long"))
    so_far = Window.partitionBy(*hour).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_sum", F.sum("_step").over(so_far)).withColumn("_n", F.count(F.lit(1)).over(so_far))
    # Structs order starts by the total before them, ends by the highest total, both then by time and id.
    rows = rows.withColumn("_start", F.struct((F.col("_sum") - F.col("_step")).alias("v"), *order, (F.col("_n") - 1).alias("n")))
    rows = rows.withColumn("_end", F.struct((-F.col("_sum")).alias("v"), *order, F.col("_n").alias("n")))
    rows = rows.withColumn("_low", F.min("_start").over(so_far))

    def span(low, high, sums=F.lit(0), reads=F.lit(0)):
        """The span from ``low`` to ``high``; their totals and counts may start ``sums`` and ``reads`` apart."""
        return F.struct((low["v"] + high["v"] - sums).alias("v"), *[low[c].alias(f"from_{c}") for c in order],
                        *[high[c].alias(f"to_{c}") for c in order], (high["n"] + reads - low["n"]).alias("n"))

    hours = rows.groupBy(*hour).agg(
        F.min(span(F.col("_low"), F.col("_end"))).alias("_within"), F.min("_start").alias("_start"), F.min("_end").alias("_end"),
        F.sum("_step").alias("_total"), F.count(F.lit(1)).alias("_reads"), F.sum((F.col("_step") == 1).cast("long")).alias("_hits"))
    earlier = Window.partitionBy("sk_d_vehicule").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_s0", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).withColumn(
        "_n0", F.coalesce(F.sum("_reads").over(earlier), F.lit(0)))
    start = F.col("_start")
    hours = hours.withColumn("_low", F.min(F.struct(
        (start["v"] + F.col("_s0")).alias("v"), *[start[c].alias(c) for c in order], (start["n"] + F.col("_n0")).alias("n"))).over(earlier))
    across = F.when(F.col("_low").isNotNull(), span(F.col("_low"), F.col("_end"), F.col("_s0"), F.col("_n0")))
    best = hours.groupBy("sk_d_vehicule").agg(
        F.min(F.least("_within", across)).alias("b"), F.sum("_reads").alias("_reads"), F.sum("_hits").alias("_hits"))
    inside = ((F.col("b.n") - F.col("b.v")) / 2).cast("long")
    return best.filter(F.col("_hits") > 0).select(
        "sk_d_vehicule", F.col("b.from_horodatage_lecture").alias("swap_from"), F.col("b.to_horodatage_lecture").alias("swap_to"),
        F.col("b.n").alias("inside_reads"), inside.alias(f"inside_{hit}"),
        (F.col("_reads") - F.col("b.n")).alias("outside_reads"), (F.col("_hits") - inside).alias(f"outside_{hit}"))
