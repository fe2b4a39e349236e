"""Telling apart the cars that share one vehicle id.

A car can only have moved so far since its last read, so every read points to
the first later read in its reach, and reads joined this way form one car's
chain. Links are searched inside short time spans, each holding the start of the
next one too. Chains are followed within a span first; only one row per piece of
a chain takes part in joining pieces across spans, whose number halves in
every pass. So an id that holds most of all reads is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscan.session import ensure_checkpoint_dir


def first_in_reach(us: np.ndarray, x: np.ndarray, y: np.ndarray, within_s: float, slack_m: float,
                   speed_m_s: float) -> np.ndarray:
    """For each read, in order of time, the position of the first later one in its reach, else -1."""
    found = np.full(len(us), -1)
    seeking, step = np.arange(len(us)), 1
    while seeking.size:
        seeking = seeking[seeking + step < len(us)]
        elapsed = (us[seeking + step] - us[seeking]) / 1e6
        seeking, elapsed = seeking[elapsed <= within_s], elapsed[elapsed <= within_s]
        later = seeking + step
        near = np.hypot(x[later] - x[seeking], y[later] - y[seeking]) <= slack_m + speed_m_s * elapsed
        found[seeking[near]] = later[near]
        seeking, step = seeking[~near], step + 1
    return found


def _chain_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Each read's first read within the span, and the read before that one in an earlier span."""
    before = pd.Index(pdf["id"]).get_indexer(pdf["before"].fillna(-1).astype("int64"))
    before[pdf["before"].isna()] = -1
    first = np.where(before < 0, np.arange(len(pdf)), before)
    while not np.array_equal(first, first[first]):
        first = first[first]
    return pd.DataFrame({"id": pdf["id"], "vehicle": pdf["vehicle"], "piece": pdf["id"].to_numpy()[first],
                         "before": pdf["before"].astype("Int64").array[first]})


def separate_cars(points: DataFrame, within_s: int = 120, slack_m: float = 30.0, speed_m_s: float = 15.0,
                  span_s: int = 600) -> DataFrame:
    """(sk_f_lect, sk_d_vehicule, car) for reads in metres; ``car`` is the id of the car's first read.

    A read reaches later ones within ``within_s`` seconds and ``slack_m`` metres plus
    ``speed_m_s`` for every second between them. If several reads point to the same
    one, the last of them is joined to it. ``span_s`` must not be below ``within_s``.
    """
    ensure_checkpoint_dir(points.sparkSession)
    us, span_us = F.unix_micros("horodatage_lecture"), F.lit(span_s * 1_000_000)
    reads = points.select(F.col("sk_f_lect").alias("id"), F.col("sk_d_vehicule").alias("vehicle"), us.alias("us"),
                          "x_m", "y_m", F.floor(us / span_us).alias("span"))
    spans = F.array_distinct(F.array("span", F.floor((F.col("us") - F.lit(within_s * 1_000_000)) / span_us)))

    def link(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["us", "id"])
        ids, own = pdf["id"].to_numpy(), pdf["span"].to_numpy() == key[1]
        after = first_in_reach(*(pdf[c].to_numpy() for c in ("us", "x_m", "y_m")), within_s, slack_m, speed_m_s)
        joined = own & (after >= 0)
        return pd.DataFrame({"before": ids[joined], "us": pdf["us"].to_numpy()[joined], "id": ids[after[joined]]})

    links = (reads.withColumn("searched", F.explode(spans)).groupBy("vehicle", "searched")
             .applyInPandas(link, "before long, us long, id long")
             .groupBy("id").agg(F.max_by("before", F.struct("us", "before")).alias("before")))
    pieces = (reads.select("id", "vehicle", "span").join(links, "id", "left").groupBy("vehicle", "span")
              .applyInPandas(_chain_starts, "id long, vehicle string, piece long, before long").checkpoint())

    # Pieces that go on from an earlier one; following two steps at a time reaches the first.
    ends = pieces.select(F.col("id").alias("before"), F.col("piece").alias("up"))
    ups = pieces.filter("id = piece and before is not null").select("piece", "before").join(ends, "before").select("piece", "up")
    moving = True
    while moving:
        further = ups.select(F.col("piece").alias("up"), F.col("up").alias("top"))
        ups = ups.join(further, "up", "left").select("piece", F.coalesce("top", "up").alias("up"),
                                                     F.col("top").isNotNull().alias("moved")).checkpoint()
        moving = not ups.filter("moved").isEmpty()
    return pieces.join(ups, "piece", "left").select(
        F.col("id").alias("sk_f_lect"), F.col("vehicle").alias("sk_d_vehicule"), F.coalesce("up", "piece").alias("car"))
