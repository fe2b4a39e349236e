"""Roads: staging centrelines, metric edges, and nearest-road search for reads.

Nearest-road search is an equi-join on grid cells, never a cross join. Each
road edge (in EPSG:32188 metres) is registered in every cell of size ``C``
that its bounding box, widened by the search radius ``R``, touches; a read
then looks up only its own cell. Any road within ``R`` of the read has an
edge registered in that cell, so the best candidate within ``R`` is exact.
The candidate edges of a cell travel as one packed value, so the join yields one
row per read and copies each cell's edges to it as plain bytes. The closest edge is
then chosen for many reads at a time with NumPy, which reads these bytes in place:
no per-pair rows.

For a nearest road at any distance, reads without one nearby look up a second
table: for every cell that holds a read, the edges that can be nearest to some
point of the cell. It is found by descending through nested cells of roads, see
``nearest_cells``. The cell tables are broadcast when their measured size
allows, and joined with a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscan.functions import geo
from curbscan.functions.udf import ship_by_value
from curbscan.settings import BROADCAST_LIMIT_BYTES

ship_by_value(__name__)

_BYTES_PER_CELL = 60
_ROAD_ATTRS = ["nom_voie", "typ_voie", "sens_cir", "classe", "arr_gch", "arr_drt"]


class ConflictingRoads(ValueError):
    """One segment id has rows that differ."""


def normalise_roads(raw: DataFrame) -> DataFrame:
    """Lower-case column names and call the segment id ``segment``."""
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    return lowered.withColumnRenamed("id_trc", "segment")


def usable_roads(raw: DataFrame) -> DataFrame:
    """Roads with a geometry, exact repeats once: (segment, geometry)."""
    roads = normalise_roads(raw).filter(F.col("geometry").isNotNull())
    return roads.select(F.col("segment").cast("long"), "geometry").distinct()


def driven_roads(raw: DataFrame) -> DataFrame:
    """``usable_roads`` with ``way``: 1 or -1 where traffic may only follow or oppose the vertex order, else 0.

    Rows that disagree about a road leave it open both ways.
    """
    roads = normalise_roads(raw).filter(F.col("geometry").isNotNull())
    way = F.when(F.min("sens_cir") == F.max("sens_cir"), F.min("sens_cir")).otherwise(0)
    return usable_roads(raw).join(roads.groupBy(F.col("segment").cast("long").alias("segment")).agg(way.alias("way")), "segment")


def stage_roads(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split delivered roads into (staged roads, quarantined rows, conflicting ids).

    Staged roads have one row per segment id; exact repeats collapse. Rows
    without geometry are quarantined. Conflicting ids are segment ids that
    still have differing rows.
    """
    roads = normalise_roads(raw)
    cols = ["segment", *[c for c in _ROAD_ATTRS if c in roads.columns], "geometry"]
    quarantine = roads.filter(F.col("geometry").isNull())
    distinct_rows = roads.filter(F.col("geometry").isNotNull()).select(*cols).distinct()
    conflicts = distinct_rows.groupBy("segment").count().filter(F.col("count") > 1).select("segment")
    return distinct_rows, quarantine, conflicts


def metric_vertices(roads: DataFrame) -> DataFrame:
    """One row per road vertex: (segment, gid, i, x_m, y_m); ``gid`` tells geometries apart."""
    v = roads.select("segment", F.xxhash64("geometry").alias("gid"),
                     F.posexplode("geometry").alias("i", "p"))
    v = v.select("segment", "gid", "i", F.col("p.x").alias("lon"), F.col("p.y").alias("lat"))
    return geo.to_metres(v, "lon", "lat", "x_m", "y_m").drop("lon", "lat")


def metric_edges(roads: DataFrame) -> DataFrame:
    """Road edges in metres with their offset along the road.

    Columns: segment, gid, i (edge = vertex i to i+1), ax, ay, bx, by, len,
    start (length of the road before the edge) and total (road length).
    Zero-length edges stay (they add no length); a road is never empty.
    """
    v = metric_vertices(roads)
    w = Window.partitionBy("segment", "gid").orderBy("i")
    e = v.select("segment", "gid", "i", F.col("x_m").alias("ax"), F.col("y_m").alias("ay"),
                 F.lead("x_m").over(w).alias("bx"), F.lead("y_m").over(w).alias("by"))
    # A road of one vertex becomes one zero-length edge at that vertex.
    e = e.withColumn("single", F.count(F.lit(1)).over(Window.partitionBy("segment", "gid")) == 1)
    e = e.filter(F.col("bx").isNotNull() | F.col("single"))
    e = e.withColumn("bx", F.coalesce("bx", "ax")).withColumn("by", F.coalesce("by", "ay")).drop("single")
    e = e.withColumn("len", F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2))
    w2 = Window.partitionBy("segment", "gid").orderBy("i")
    e = e.withColumn("start", F.coalesce(
        F.sum("len").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    e = e.withColumn("total", F.sum("len").over(Window.partitionBy("segment", "gid")))
    return e


def record(whole: list[str], real: list[str]) -> np.dtype:
    """Layout of packed entries: eight bytes for each field, whole numbers first."""
    return np.dtype([(n, "<i8") for n in whole] + [(n, "<f8") for n in real])


EDGE = record(["segment", "i"], ["ax", "ay", "dx", "dy", "inv_l2", "len", "start", "total"])


def _edge_struct(extra: tuple[str, ...] = ()) -> Column:
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    l2 = dx * dx + dy * dy
    inv = F.when(l2 > 0, F.lit(1.0) / F.when(l2 > 0, l2)).otherwise(F.lit(0.0))
    return F.struct(F.col("segment"), F.col("i"), F.col("ax"), F.col("ay"), dx.alias("dx"), dy.alias("dy"),
                    inv.alias("inv_l2"), F.col("len"), F.col("start"), F.col("total"), *[F.col(c) for c in extra])


def once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value comes out of a one-element ``explode_outer``: filters on it stay
    above the generator instead of being pushed down with the expression
    substituted, which would repeat an expensive array scan in the filter.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def cell_index(edges: DataFrame, radius: float, cell: float, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cell table (cx, cy, cand) where ``cand`` lists the edges within ``radius`` reach.

    ``extra`` edge columns travel along in every candidate entry.
    """
    edge = _edge_struct(extra)

    def span(lo: Column, hi: Column) -> Column:
        return F.sequence(F.floor((lo - F.lit(radius)) / F.lit(cell)).cast("long"),
                          F.floor((hi + F.lit(radius)) / F.lit(cell)).cast("long"))

    cells = edges.select(
        edge.alias("e"),
        F.explode(span(F.least("ax", "bx"), F.greatest("ax", "bx"))).alias("cx"),
        F.least("ay", "by").alias("lo_y"), F.greatest("ay", "by").alias("hi_y"))
    cells = cells.select("e", "cx", F.explode(span(F.col("lo_y"), F.col("hi_y"))).alias("cy"))
    return cells.groupBy("cx", "cy").agg(F.collect_list("e").alias("cand"))


def pack(fields: dict[str, np.ndarray], counts: np.ndarray, kind: np.dtype) -> pa.Array:
    """The entries of each row (``counts`` each, one row's after the other's) as one binary value."""
    entries = np.empty(int(counts.sum()), kind)
    for name in kind.names:
        entries[name] = fields[name]
    ends = np.append(0, np.cumsum(counts) * kind.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(entries)])


def unpack(values: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """How many entries each row packs, and all of them one after the other."""
    values = values.fill_null(b"")
    _, ends, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(len(values), np.int64), np.empty(0, kind)
    ends = np.frombuffer(ends, np.int32)[values.offset:values.offset + len(values) + 1]
    return np.diff(ends) // kind.itemsize, np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind)


def packed_cells(cells: DataFrame, kind: np.dtype) -> DataFrame:
    """A cell table with the edges listed in ``cand`` packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch["cand"].flatten()
            fields = {f.name: v.to_numpy(zero_copy_only=False) for f, v in zip(edges.type, edges.flatten())}
            counts = pc.list_value_length(batch["cand"]).to_numpy()
            yield pa.record_batch([batch["cx"], batch["cy"], pack(fields, counts, kind)], ["cx", "cy", "cand"])
    return cells.select("cx", "cy", "cand").mapInArrow(run, "cx long, cy long, cand binary")


def project(px: np.ndarray, py: np.ndarray, e: np.ndarray) -> dict[str, np.ndarray]:
    """Closest point of each edge to its point (px, py), in the fields of ``ROAD_TYPE``."""
    rx, ry = px - e["ax"], py - e["ay"]
    t = np.maximum(0.0, np.minimum(1.0, (rx * e["dx"] + ry * e["dy"]) * e["inv_l2"]))
    qx, qy = e["ax"] + t * e["dx"], e["ay"] + t * e["dy"]
    d2 = (px - qx) * (px - qx) + (py - qy) * (py - qy)
    return {"d2": d2, "segment": e["segment"], "i": e["i"], "t": t, "qx": qx, "qy": qy, "pos": e["start"] + t * e["len"],
            "total": e["total"], "side": np.sign(e["dx"] * ry - e["dy"] * rx).astype(np.int32), "d": np.sqrt(d2)}


def first_least(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that list values (``counts`` each), and where the first least value of each one stands."""
    rows = np.flatnonzero(counts)
    if not len(rows):
        return rows, rows
    least = np.minimum.reduceat(values, (np.cumsum(counts) - counts)[rows])
    at = np.flatnonzero(values == np.repeat(least, counts[rows]))
    rows, first = np.unique(np.repeat(rows, counts[rows])[at], return_index=True)
    return rows, at[first]


ROAD_TYPE = ("struct<d2:double,segment:bigint,i:int,t:double,qx:double,qy:double,pos:double,total:double,"
             "side:int,d:double>")


def _closest(x: pa.Array, y: pa.Array, cand: pa.Array) -> pa.Array:
    """The closest of the edges listed for each point; the first one if several are."""
    counts, e = unpack(cand, EDGE)
    px, py = (v.to_numpy(zero_copy_only=False) for v in (x, y))
    rx, ry = np.repeat(px, counts) - e["ax"], np.repeat(py, counts) - e["ay"]
    t = np.maximum(0.0, np.minimum(1.0, (rx * e["dx"] + ry * e["dy"]) * e["inv_l2"]))
    ex, ey = rx - t * e["dx"], ry - t * e["dy"]
    rows, at = first_least(ex * ex + ey * ey, counts)
    found = project(px[rows], py[rows], e[at])
    place = np.full(len(counts), -1)
    place[rows] = np.arange(len(rows))
    return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found)).take(
        pa.array(place, mask=place < 0))


# Search radius and cell size that answer "within 10 m" questions, and the cell size for any distance.
NEAR_RADIUS, NEAR_CELL = 10.0, 100.0
ANY_CELL = 200.0
# Cells nest eight by eight; this many times over, four of them hold every place on Earth.
_NEST, _DEPTH = 8, 6


def broadcast_if_small(cells: DataFrame, kind: np.dtype = EDGE) -> DataFrame:
    """The cell table, packed and persisted, marked for broadcast if its measured size allows."""
    cells = packed_cells(cells, kind).persist()
    size = cells.agg(F.sum(F.octet_length("cand") + _BYTES_PER_CELL)).first()[0] or 0
    return F.broadcast(cells) if size <= BROADCAST_LIMIT_BYTES else cells


def _can_be_nearest(pairs: DataFrame, cell: float) -> DataFrame:
    """Pairs of a cell (cx, cy) and a box (x0, y0, x1, y1) that may hold the nearest road of some point of the cell.

    Every point of a cell has a road no farther than the far side of any box, so
    a box whose near side is farther than that can't hold its nearest one.
    """
    def gaps(axis: str) -> tuple[Column, Column]:
        lo, hi = F.col(f"c{axis}") * cell, (F.col(f"c{axis}") + 1) * cell
        return (F.greatest(F.col(f"{axis}0") - hi, lo - F.col(f"{axis}1"), F.lit(0.0)),
                F.greatest(F.col(f"{axis}1") - lo, hi - F.col(f"{axis}0")))

    (near_x, far_x), (near_y, far_y) = gaps("x"), gaps("y")
    farthest = F.min(F.hypot(far_x, far_y)).over(Window.partitionBy("cx", "cy"))
    # A millimetre covers rounding.
    return pairs.withColumn("_bound", farthest).filter(F.hypot(near_x, near_y) <= F.col("_bound") + 0.001).drop("_bound")


def nearest_cells(points: DataFrame, edges: DataFrame, x: str = "x_m", y: str = "y_m", cell: float = ANY_CELL) -> DataFrame:
    """Cell table (cx, cy, cand) of the cells that hold points: ``cand`` lists the edges that can be nearest there.

    The search starts at the largest nested cells of roads and goes on only within
    those that can hold a nearest road, so neither a cell nor a task meets the
    whole network, however far away the points are.
    """
    def place(column: Column, size: float = 1) -> Column:
        return F.floor(column / size).cast("long")

    found = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        place(F.col(x), cell).alias("cx"), place(F.col(y), cell).alias("cy")).distinct()
    corners = F.array(*[F.struct(F.lit(i).cast("long").alias("px"), F.lit(j).cast("long").alias("py"))
                        for i in (-1, 0) for j in (-1, 0)])
    found = found.select("cx", "cy", F.inline(corners))
    ends = {f"{a}{n}": f(f"a{a}", f"b{a}") for a in "xy" for n, f in ((0, F.least), (1, F.greatest))}
    boxes = edges.select(_edge_struct().alias("e"), *[c.alias(n) for n, c in ends.items()]).withColumns(
        {f"p{a}": place((F.col(f"{a}0") + F.col(f"{a}1")) / 2, cell) for a in "xy"}).persist()
    for level in reversed(range(_DEPTH)):
        inner = boxes.groupBy(place(F.col("px"), _NEST ** level).alias("nx"), place(F.col("py"), _NEST ** level).alias("ny")).agg(
            F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1"))
        inner = inner.withColumns({"px": place(F.col("nx"), _NEST), "py": place(F.col("ny"), _NEST)})
        found = _can_be_nearest(found.join(inner, ["px", "py"]), cell).select(
            "cx", "cy", F.col("nx").alias("px"), F.col("ny").alias("py"))
    return _can_be_nearest(found.join(boxes, ["px", "py"]), cell).groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list("e")).alias("cand"))


def nearest_road(points: DataFrame, roads: DataFrame, x: str = "x_m", y: str = "y_m",
                 near_only: bool = False, out: str = "road") -> DataFrame:
    """Add struct ``out`` describing each point's nearest road (NULL when none qualifies).

    Every point gets its nearest road whatever the distance; with ``near_only``,
    only roads within 10 m count. Fields:
    d (metres), segment, i (edge), t, qx, qy (closest point, metres), pos
    (metres along the road), total (road length), side (+1 left, -1 right of
    the edge direction, 0 on it).
    """
    return nearest_edge(points, metric_edges(roads).persist(), x, y, near_only, out)


def nearest_edge(points: DataFrame, edges: DataFrame, x: str = "x_m", y: str = "y_m",
                 near_only: bool = False, out: str = "road") -> DataFrame:
    """``nearest_road`` over prepared metric edges (see ``metric_edges``)."""
    # Candidates sorted by (segment, edge): the first minimum is then the tie-break winner.
    near = cell_index(edges, NEAR_RADIUS, NEAR_CELL).withColumn("cand", F.array_sort("cand"))
    df = _search(points.withColumn(out, F.lit(None).cast(ROAD_TYPE)), broadcast_if_small(near), NEAR_CELL, NEAR_RADIUS, x, y, out)
    if near_only:
        return df
    return _search(df, broadcast_if_small(nearest_cells(points, edges, x, y)), ANY_CELL, None, x, y, out)


def _search(df: DataFrame, cells: DataFrame, cell: float, radius: float | None, x: str, y: str, out: str) -> DataFrame:
    """Give points without a road yet the nearest edge of their cell, if it lies within ``radius``."""
    cells = cells.withColumnRenamed("cx", "_lcx").withColumnRenamed("cy", "_lcy")
    unresolved = F.col(out).isNull() & F.col(x).isNotNull() & F.col(y).isNotNull()
    # The NULL ``_ky`` of a resolved read meets no cell; its ``_kx`` spreads such reads over
    # all tasks when the join shuffles.
    df = df.withColumn("_kx", F.when(unresolved, F.floor(F.col(x) / cell).cast("long")).otherwise(F.xxhash64(x, y))).withColumn(
        "_ky", F.when(unresolved, F.floor(F.col(y) / cell).cast("long")))
    df = df.join(cells, (F.col("_kx") == F.col("_lcx")) & (F.col("_ky") == F.col("_lcy")), "left")
    # Edges are listed by segment and place, so ties go to the lowest segment and edge.
    df = once(df, F.arrow_udf(_closest, ROAD_TYPE)(x, y, "cand"), "_best")
    best = F.col("_best")
    if radius is not None:
        best = F.when(best["d"] <= F.lit(radius), best)
    return df.withColumn(out, F.coalesce(F.col(out), best)).drop("_kx", "_ky", "_lcx", "_lcy", "cand", "_best")


def read_points(reads: DataFrame) -> DataFrame:
    """Reads with a usable position (latitude not 0) and their metric coordinates."""
    return geo.to_metres(reads.filter(F.col("latitude") != 0), "longitude", "latitude", "x_m", "y_m")


def reads_near_roads(reads: DataFrame, raw_roads: DataFrame) -> DataFrame:
    """Reads within 10 m of their nearest road, with the ``road`` struct."""
    located = nearest_road(read_points(reads), usable_roads(raw_roads), near_only=True)
    return located.filter(F.col("road").isNotNull())
