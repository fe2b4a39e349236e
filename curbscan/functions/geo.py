"""Planar geometry for reads and roads as native column expressions.

Points are ``struct<x, y>`` in degrees (EPSG:4326, x = longitude). Metric work
happens in EPSG:32188 (NAD83 / MTM zone 8), a transverse Mercator projection
computed with the sixth-order Krueger series (Karney, 2011, "Transverse
Mercator with an accuracy of a few nanometres"). The projection is written as
a chain of projections so that each staged column is evaluated once per row.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscan.settings import (TM_A, TM_FALSE_EASTING, TM_FALSE_NORTHING, TM_INV_F, TM_K0,
                               TM_LON0)

_F = 1.0 / TM_INV_F
_N = _F / (2.0 - _F)
_E = math.sqrt(_F * (2.0 - _F))
_RECT_A = TM_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0 + _N ** 6 / 256.0)
_SCALE = TM_K0 * _RECT_A


def _series(n: float) -> tuple[list[float], list[float]]:
    """Krueger series coefficients alpha (forward) and beta (inverse) to order n^6."""
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    return alpha, beta


_ALPHA, _BETA = _series(_N)


def _tmp() -> str:
    return "_g" + uuid.uuid4().hex[:8]


def to_metres(df: DataFrame, lon: str, lat: str, x_out: str, y_out: str) -> DataFrame:
    """Add EPSG:32188 easting and northing (metres) for degree columns ``lon``, ``lat``."""
    phi, t, xi, eta = _tmp(), _tmp(), _tmp(), _tmp()
    dlam = F.radians(F.col(lon).cast("double") - F.lit(TM_LON0))
    sin_phi = F.sin(F.radians(F.col(lat).cast("double")))
    df = df.withColumn(phi, F.struct(sin_phi.alias("s"), dlam.alias("l")))
    s, lam = F.col(phi)["s"], F.col(phi)["l"]
    df = df.withColumn(t, F.sinh(F.atanh(s) - F.lit(_E) * F.atanh(F.lit(_E) * s)))
    tc = F.col(t)
    df = df.withColumn(xi, F.atan2(tc, F.cos(lam)))
    df = df.withColumn(eta, F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tc * tc)))
    xc, ec = F.col(xi), F.col(eta)
    x_sum: Column = ec
    y_sum: Column = xc
    for j, a in enumerate(_ALPHA, start=1):
        k = 2.0 * j
        y_sum = y_sum + F.lit(a) * F.sin(F.lit(k) * xc) * F.cosh(F.lit(k) * ec)
        x_sum = x_sum + F.lit(a) * F.cos(F.lit(k) * xc) * F.sinh(F.lit(k) * ec)
    df = df.withColumn(x_out, F.lit(TM_FALSE_EASTING) + F.lit(_SCALE) * x_sum)
    df = df.withColumn(y_out, F.lit(TM_FALSE_NORTHING) + F.lit(_SCALE) * y_sum)
    return df.drop(phi, t, xi, eta)


def to_degrees(df: DataFrame, x: str, y: str, lon_out: str, lat_out: str, iterations: int = 4) -> DataFrame:
    """Add longitude and latitude (degrees) for EPSG:32188 columns ``x``, ``y``."""
    xi, eta, xp, ep, taup, tau = _tmp(), _tmp(), _tmp(), _tmp(), _tmp(), _tmp()
    df = df.withColumn(xi, (F.col(y) - F.lit(TM_FALSE_NORTHING)) / F.lit(_SCALE))
    df = df.withColumn(eta, (F.col(x) - F.lit(TM_FALSE_EASTING)) / F.lit(_SCALE))
    xc, ec = F.col(xi), F.col(eta)
    xs: Column = xc
    es: Column = ec
    for j, b in enumerate(_BETA, start=1):
        k = 2.0 * j
        xs = xs - F.lit(b) * F.sin(F.lit(k) * xc) * F.cosh(F.lit(k) * ec)
        es = es - F.lit(b) * F.cos(F.lit(k) * xc) * F.sinh(F.lit(k) * ec)
    df = df.withColumn(xp, xs).withColumn(ep, es)
    xpc, epc = F.col(xp), F.col(ep)
    df = df.withColumn(taup, F.sin(xpc) / F.sqrt(F.sinh(epc) * F.sinh(epc) + F.cos(xpc) * F.cos(xpc)))
    df = df.withColumn(tau, F.col(taup))
    e2 = _E * _E
    for _ in range(iterations):
        tc, tp = F.col(tau), F.col(taup)
        root = F.sqrt(F.lit(1.0) + tc * tc)
        sig = F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tc / root))
        tpi = tc * F.sqrt(F.lit(1.0) + sig * sig) - sig * root
        step = ((tp - tpi) / F.sqrt(F.lit(1.0) + tpi * tpi)
                * (F.lit(1.0) + F.lit(1.0 - e2) * tc * tc) / (F.lit(1.0 - e2) * root))
        df = df.withColumn(tau, tc + step)
    df = df.withColumn(lat_out, F.degrees(F.atan(F.col(tau))))
    df = df.withColumn(lon_out, F.lit(TM_LON0) + F.degrees(F.atan2(F.sinh(epc), F.cos(xpc))))
    return df.drop(xi, eta, xp, ep, taup, tau)


def interpolate_point(line: Column, fraction: Column) -> Column:
    """Point at ``fraction`` (0-1) of a polyline's length, in the line's own units.

    Zero-length edges add no length; a fraction at a vertex gives that vertex.
    """
    def seg_len(a: Column, b: Column) -> Column:
        return F.sqrt((b["x"] - a["x"]) * (b["x"] - a["x"]) + (b["y"] - a["y"]) * (b["y"] - a["y"]))

    n = F.size(line)
    edges = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda k: F.struct(F.element_at(line, k).alias("a"),
                                           F.element_at(line, F.least(k + 1, n)).alias("b")))
    lens = F.transform(edges, lambda e: seg_len(e["a"], e["b"]))
    total = F.aggregate(lens, F.lit(0.0), lambda acc, v: acc + v)
    target = F.greatest(F.lit(0.0), F.least(F.lit(1.0), fraction)) * total
    # Cumulative length before each edge, then the first edge whose end reaches the target.
    starts = F.transform(lens, lambda v, k: F.aggregate(F.slice(lens, 1, k), F.lit(0.0), lambda acc, u: acc + u))
    spans = F.arrays_zip(edges.alias("e"), lens.alias("l"), starts.alias("s"))
    hit = F.filter(spans, lambda z: (z["s"] + z["l"] >= target) & (z["l"] > 0))
    chosen = F.coalesce(F.element_at(hit, 1), F.element_at(spans, -1))
    t = F.when(chosen["l"] > 0, (target - chosen["s"]) / chosen["l"]).otherwise(F.lit(0.0))
    a, b = chosen["e"]["a"], chosen["e"]["b"]
    return F.struct((a["x"] + t * (b["x"] - a["x"])).alias("x"), (a["y"] + t * (b["y"] - a["y"])).alias("y"))
