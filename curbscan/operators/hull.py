"""Convex hull of read positions per correction window, used as the study area.

Points are reduced where they lie: every partition keeps only the hull
vertices of its own points for each window (``mapInPandas``), and a final
per-window step (``applyInPandas``) builds the hull of those few vertices.
Orientation tests run on integer coordinates (degrees x 1e10, the stored
precision), so collinear and repeated points are decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscan.functions import time as tfn
from curbscan.functions.udf import ship_by_value
from curbscan.settings import LOCAL_TZ

ship_by_value(__name__)

_SCALE = 10 ** 10


def monotone_chain(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Hull corners counter-clockwise from the smallest (x, y), no repeats or mid-edge points."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list[tuple[int, int]] = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list[tuple[int, int]] = []
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    return hull


def _to_int(values: pd.Series) -> list[int]:
    return [int(round(v * _SCALE)) for v in values]


def _partial_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    groups: dict[int, list[tuple[int, int]]] = {}
    for pdf in batches:
        for wid, part in pdf.groupby("wid"):
            points = zip(_to_int(part["x"]), _to_int(part["y"]))
            groups[int(wid)] = monotone_chain([*groups.get(int(wid), []), *points])
    rows = [(wid, x, y) for wid, corners in groups.items() for x, y in corners]
    yield pd.DataFrame(rows, columns=["wid", "xi", "yi"]).astype({"wid": "int64", "xi": "int64", "yi": "int64"})


def _final_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    hull = monotone_chain(list(zip(pdf["xi"].astype(int), pdf["yi"].astype(int))))
    return pd.DataFrame({"wid": [int(pdf["wid"].iloc[0])] * len(hull), "k": list(range(len(hull))),
                         "x": [p[0] / _SCALE for p in hull], "y": [p[1] / _SCALE for p in hull]})


def point_hulls(points: DataFrame) -> DataFrame:
    """Hull per ``wid`` of points (wid, x, y): (wid, hull array<struct<x,y>>)."""
    partial = points.select("wid", "x", "y").mapInPandas(_partial_hulls, "wid long, xi long, yi long")
    final = partial.groupBy("wid").applyInPandas(_final_hull, "wid long, k long, x double, y double")
    return final.groupBy("wid").agg(F.array_sort(F.collect_list(F.struct("k", "x", "y"))).alias("h")).select(
        "wid", F.transform("h", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("hull"))


def window_hulls(reads: DataFrame, side_swaps: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per (vehicle, swap_after) window: hull of all valid reads in it and their count.

    Points are the positions of every read (any vehicle) with latitude not 0
    and local time after ``swap_after`` and at or before ``swap_before``.
    """
    spark = reads.sparkSession
    windows = (side_swaps.groupBy("sk_d_vehicule", "swap_after").agg(F.max("swap_before").alias("swap_before"))
               .orderBy("sk_d_vehicule", "swap_after").collect())
    schema = "wid long, sk_d_vehicule string, swap_after timestamp_ntz, swap_before timestamp_ntz"
    wdf = spark.createDataFrame([(i, w["sk_d_vehicule"], w["swap_after"], w["swap_before"])
                                 for i, w in enumerate(windows)], schema)
    empty_hull = F.array().cast("array<struct<x:double,y:double>>")
    if not windows:
        return wdf.select("sk_d_vehicule", "swap_after", empty_hull.alias("hull"), F.lit(0).cast("long").alias("points"))
    # Windows are expanded to their local dates so reads meet them through an equi-join.
    days = wdf.select("wid", "swap_after", "swap_before", F.explode(F.sequence(
        F.to_date("swap_after"), F.to_date("swap_before"))).alias("local_date"))
    lo = min(w["swap_after"] for w in windows).date()
    hi = max(w["swap_before"] for w in windows).date()
    pts = reads.filter((F.col("latitude") != 0)
                       & F.col("date_lecture").between(F.date_sub(F.lit(lo), 1), F.date_add(F.lit(hi), 1)))
    pts = pts.select(F.col("geom_point.x").alias("x"), F.col("geom_point.y").alias("y"),
                     tfn.instant_to_local_wall(F.col("horodatage_lecture"), tz).alias("local_time"))
    pts = pts.withColumn("local_date", F.to_date("local_time")).join(F.broadcast(days), "local_date").filter(
        (F.col("local_time") > F.col("swap_after")) & (F.col("local_time") <= F.col("swap_before")))
    counts = pts.groupBy("wid").agg(F.count_distinct("x", "y").alias("points"))
    hulls = point_hulls(pts)
    return wdf.join(hulls, "wid", "left").join(counts, "wid", "left").select(
        "sk_d_vehicule", "swap_after", F.coalesce(F.col("hull"), empty_hull).alias("hull"),
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"))
