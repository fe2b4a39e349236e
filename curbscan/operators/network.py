"""Road network topology: links at shared end vertices and connected components.

Components use the alternating large-star / small-star edge rewriting of
Kiveris et al. (2014, "Connected Components in MapReduce and Beyond"). Every
round is a pair of aggregations and joins over the edge list, the number of
rounds grows with the logarithm of the component size rather than its
diameter, and each round's edges are checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscan.session import ensure_checkpoint_dir


def end_vertices(roads: DataFrame) -> DataFrame:
    """(segment, x, y) of the first and last vertex of every road."""
    ends = roads.select("segment", F.array(F.element_at("geometry", 1), F.element_at("geometry", -1)).alias("e"))
    return ends.select("segment", F.explode("e").alias("p")).select(
        "segment", F.col("p.x").alias("x"), F.col("p.y").alias("y")).distinct()


def end_vertex_links(roads: DataFrame) -> DataFrame:
    """(segment_a, segment_b), a < b, for roads sharing an end vertex exactly."""
    v = end_vertices(roads.filter(F.size("geometry") > 0))
    a = v.select(F.col("segment").alias("segment_a"), "x", "y")
    b = v.select(F.col("segment").alias("segment_b"), "x", "y")
    return (a.join(b, ["x", "y"]).filter(F.col("segment_a") < F.col("segment_b"))
            .select("segment_a", "segment_b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mv")).withColumn("m", F.least("u", "mv"))
    return (both.join(m.select("u", "m"), "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    joined = d.join(m, "u")
    moved = joined.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component (smallest member id) and size for every node.

    ``nodes`` has column ``segment``; ``links`` has ``segment_a``, ``segment_b``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = links.select(F.col("segment_a").alias("u"), F.col("segment_b").alias("v")).distinct()
    edges = edges.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint()
        # Both edge sets are distinct, so they are equal when a full outer join
        # leaves no edge unmatched on either side.
        diff = nxt.withColumn("_a", F.lit(1)).join(edges.withColumn("_b", F.lit(1)), ["u", "v"], "full_outer")
        changed = diff.filter(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count()
        edges = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node points straight at its component's minimum.
    parent = edges.select(F.greatest("u", "v").alias("segment"), F.least("u", "v").alias("p")).groupBy(
        "segment").agg(F.min("p").alias("p"))
    labelled = nodes.join(parent, "segment", "left").select(
        "segment", F.coalesce(F.least("p", "segment"), F.col("segment")).alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("segment", "component", "size")


def road_distances(ends: DataFrame, reach: float) -> DataFrame:
    """(a, b, metres): the shortest way along the roads between two road ends, up to ``reach`` metres.

    ``ends`` has s, e (a road's end vertices), total (its length) and way (1 or -1 for
    roads that may only be driven along or against their vertex order, else 0).
    Each round joins the ways known so far end to end, which doubles the number of
    roads they may span; only short ways are kept, so their number grows with the
    roads, not with pairs of them.
    """
    ensure_checkpoint_dir(ends.sparkSession)
    along = ends.filter(F.col("way") >= 0).select(F.col("s").alias("a"), F.col("e").alias("b"), F.col("total").alias("metres"))
    against = ends.filter(F.col("way") <= 0).select(F.col("e").alias("a"), F.col("s").alias("b"), F.col("total").alias("metres"))

    def shortest(ways: DataFrame) -> DataFrame:
        return ways.filter((F.col("a") != F.col("b")) & (F.col("metres") <= reach)).groupBy("a", "b").agg(
            F.min("metres").alias("metres")).checkpoint()

    def state(ways: DataFrame) -> tuple:
        # Whole micrometres add up to the same sum in any order.
        return tuple(ways.agg(F.count("*"), F.sum(F.round(F.col("metres") * 1e6).cast("long"))).first())

    ways, before = shortest(along.unionByName(against)), None
    while before != (before := state(ways)):
        onward = ways.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("metres").alias("more"))
        joined = ways.join(onward, "b").select("a", F.col("c").alias("b"), (F.col("metres") + F.col("more")).alias("metres"))
        ways = shortest(ways.unionByName(joined))
    return ways
