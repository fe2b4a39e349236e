"""Exact top-k search by inner product with cover trees on both sides.

Vectors are packed into blocks, each indexed by a cover tree: a node's children
lie within half its radius and keep that distance from each other. Queries get a
tree too. A search walks pairs of nodes and bounds the best inner product that
any of their members can reach from the centres and covering radii; a pair that
can't beat the worst k-th score in its query group is skipped with everything
below it. Queries travel in blocks of bounded size against all indexed rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscan.llm.texts import quoted
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table

#: Rows of an indexed block, rows that are searched without a split, and most children of a node.
BLOCK_ROWS, LEAF_ROWS, MOST_CHILDREN = 8192, 64, 128
#: Queries sent out together, and indexed rows that give them a first k-th score.
QUERY_ROWS, SEED_ROWS = 20_000, 2_000


def matrix(vectors: list) -> np.ndarray:
    """Integer rows; shorter vectors are padded with zeros."""
    rows = np.zeros((len(vectors), max((len(v) for v in vectors), default=0)), np.int64)
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, as integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class CoverTree:
    """Rows in an order that keeps each node's members together, and the nodes over them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.nodes: list[tuple[int, int, np.ndarray, float, list[int]]] = []
        points, order = rows.astype(np.float64), []

        def grow(members: np.ndarray, centre: int) -> int:
            away = np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))
            radius, start, node = float(away.max()), len(order), len(self.nodes)
            self.nodes.append(None)
            groups, rest = [], members
            if len(members) > LEAF_ROWS and radius > 0:
                head = centre
                while len(rest) and len(groups) < MOST_CHILDREN:
                    near = np.sqrt(((points[rest] - points[head]) ** 2).sum(axis=1)) <= radius / 2
                    groups.append((rest[near], head))
                    rest = rest[~near]
                    head = int(rest[0]) if len(rest) else head
            if groups and not len(rest):
                children = [grow(*group) for group in groups]
            else:  # few rows, or rows too far apart for any grouping
                children = []
                order.extend(members)
            self.nodes[node] = (start, len(order), points[centre], radius, children)
            return node

        if len(rows):
            grow(np.arange(len(rows)), 0)
        self.ids, self.rows = ids[order], rows[order]


class BestScores:
    """The k best (score, id) of every query row; ties go to the smaller id."""

    def __init__(self, queries: CoverTree, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor
        self.scores = np.full((len(queries.ids), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def worst(self, start: int, end: int) -> int:
        """A score that every k-th best of these queries reaches."""
        return int(np.maximum(self.scores[start:end, -1], self.floor[start:end]).min())

    def add(self, start: int, own: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of data rows ``ids`` for the queries from ``start`` on."""
        end = start + len(own)
        least = np.maximum(self.scores[start:end, -1], self.floor[start:end])
        if scores.shape[1] > self.k + 1:  # one place more, as the query itself may be among them
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        q, d = np.nonzero((scores >= least[:, None]) & (ids[None, :] != own[:, None]))
        all_q = np.concatenate([q, np.repeat(np.arange(len(own)), self.k)])
        all_s = np.concatenate([scores[q, d], self.scores[start:end].ravel()])
        all_i = np.concatenate([ids[d], self.ids[start:end].ravel()])
        # ~s orders scores downwards without overflow at the smallest integer.
        by = np.lexsort((all_i, ~all_s, all_q))
        first = np.searchsorted(all_q[by], np.arange(len(own)))
        best = by[first[:, None] + np.arange(self.k)]
        self.scores[start:end], self.ids[start:end] = all_s[best], all_i[best]


def search(queries: CoverTree, data: CoverTree, k: int, floor: np.ndarray) -> BestScores:
    """The k best rows of ``data`` for each query, among those that can reach ``floor``."""
    best = BestScores(queries, k, floor)

    def bound(q: int, d: int) -> float:
        (_, _, a, ra, _), (_, _, b, rb, _) = queries.nodes[q], data.nodes[d]
        width = min(len(a), len(b))
        top = a[:width] @ b[:width] + ra * np.linalg.norm(b) + rb * np.linalg.norm(a) + ra * rb
        return top + 1e-9 * abs(top) + 1e-6  # never below the true bound by rounding

    pairs = [(bound(0, 0), 0, 0)] if queries.nodes and data.nodes else []
    while pairs:
        top, q, d = pairs.pop()
        (qs, qe, _, qr, q_below), (ds, de, _, dr, d_below) = queries.nodes[q], data.nodes[d]
        if top < best.worst(qs, qe):
            continue
        if not q_below and not d_below:
            best.add(qs, queries.ids[qs:qe], products(queries.rows[qs:qe], data.rows[ds:de]), data.ids[ds:de])
        elif q_below and (not d_below or qr >= dr):
            pairs += sorted((bound(x, d), x, d) for x in q_below)
        else:
            pairs += sorted((bound(q, x), q, x) for x in d_below)
    return best


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                        vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For each query row its ``k`` best other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become floor(``scale`` * x); scores are integer inner products, and
    ties go to the smaller id. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows with a null id. Shorter vectors count as
    padded with zeros. Rows that repeat an id and its vector count once. Queries with fewer than ``k`` other rows return those there
    are. Among equal vectors only the ``k`` + 1 smallest ids can be in any answer,
    so only they are indexed, however often a vector repeats.
    """
    spark = vectors.sparkSession
    whole = F.transform(quoted(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.filter(usable(quoted(vector_col)) & quoted(id_col).isNotNull()).select(
        quoted(id_col).cast("long").alias("id"), whole.alias("v"), is_query.alias("query"))
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index_path = new_work_path(spark, "vector-index")

    def blocks(batches):
        """Rows arrive in batches; full blocks leave as they fill up."""
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield pack(pd.concat(waiting))
                waiting = []
        if waiting:
            yield pack(pd.concat(waiting))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        data = matrix(list(rows["v"]))
        return pd.DataFrame({"ids": [rows["id"].to_numpy(np.int64).tobytes()], "v": [data.tobytes()],
                             "width": [data.shape[1]]})

    (rows.select("id", "v").distinct().withColumn("_n", nth).filter(F.col("_n") <= k + 1).select("id", "v")
     .mapInPandas(blocks, "ids binary, v binary, width int").write.parquet(index_path))
    index = spark.read.parquet(index_path)
    queries = rows.filter("query").select("id", "v").distinct()
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    # Ids are chosen first, so that only the seeds' vectors are compared for repeats.
    seed_ids = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SEED_ROWS)
    seeds = rows.join(F.broadcast(seed_ids), "id", "left_semi").select("id", "v").distinct().limit(SEED_ROWS).toPandas()

    def answers(part: int) -> DataFrame:
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        tree = CoverTree(own["id"].to_numpy(np.int64), matrix(list(own["v"])))
        start = BestScores(tree, k, np.full(len(own), np.iinfo(np.int64).min))
        if len(own):
            start.add(0, tree.ids, products(tree.rows, matrix(list(seeds["v"]))), seeds["id"].to_numpy(np.int64))
        shared = spark.sparkContext.broadcast((tree.ids, tree.rows, start.scores[:, -1]))

        def find(batches):
            ids, rows, floor = shared.value
            order = np.argsort(ids)
            tree = CoverTree(ids, rows)
            floor = floor[order[np.searchsorted(ids, tree.ids, sorter=order)]]
            for batch in batches:
                for block in batch.itertuples(index=False):
                    ids = np.frombuffer(block.ids, np.int64)
                    data = CoverTree(ids, np.frombuffer(block.v, np.int64).reshape(len(ids), block.width))
                    best = search(tree, data, k, floor)
                    found = best.ids.ravel() != np.iinfo(np.int64).max
                    yield pd.DataFrame({"query_id": np.repeat(tree.ids, k)[found], "vec_id": best.ids.ravel()[found],
                                        "score": best.scores.ravel()[found]})

        return index.mapInPandas(find, "query_id long, vec_id long, score long")

    found = reduce(DataFrame.unionByName, map(answers, range(parts)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    return top_k_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
