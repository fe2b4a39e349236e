"""Merkle manifest of a table of documents.

Every document is a leaf. The leaves of a group (a language, say) form a tree in
id order, and the roots of the groups form one more tree, whose root stands for
the whole table. With the hashes beside its way up, its proof, a document can be
checked against that root without reading any other document.

Trees are built with conditional aggregates that spread the children of a parent
into one column per slot: all columns together hash to the parent, all but a
child's own are its siblings. One row holds several levels of a tree at once, so
a shuffle moves up by those levels instead of one. Going back down, each row
hands its parent's proof on to its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscan.llm.texts import quoted
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table

#: Most slot columns of one row, and the fields that a leaf covers.
MAX_SLOTS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over all ``values``: each ``-`` if null, else its byte count, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``pos``, their place from 0 within ``tree`` in ``order``, and ``size``, the tree's leaves.

    Rows are sorted by range over all tasks; only the counts of each range are
    added up, so a tree may hold any share of the rows.
    """
    keys = ["tree", *order]
    rows = _stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_at", 33).alias("_part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = _stored(rows.groupBy("tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size")), "manifest-ranges")
    return rows.withColumn("_part", part).join(ranges, ["tree", "_part"]).withColumn(
        "pos", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


class HashTrees:
    """Hash trees over ordered leaves, one for each value of ``tree``.

    ``leaves`` has the columns tree, pos, size (see ``in_order``), digest and item,
    a struct that stays with its leaf. Every ``fanout`` consecutive nodes hash to their
    parent until one node remains; the last run may be shorter.
    """

    def __init__(self, leaves: DataFrame, fanout: int = 2):
        self.fanout, self.height = fanout, 1
        while fanout ** (self.height + 1) <= MAX_SLOTS:
            self.height += 1
        self.slots = fanout ** self.height
        self.rows = []
        nodes = leaves
        most = nodes.agg(F.max("size")).first()[0] or 0
        while most:
            self.rows.append(_stored(self._pivot(nodes), "manifest-level"))
            nodes = self._hashed(self.rows[-1]).select(
                "tree", F.col("block").alias("pos"), F.col(f"size{self.height}").alias("size"),
                F.col(f"node{self.height}_0").alias("digest"), F.struct("tree").alias("item"))
            most = -(-most // self.slots) if most > self.slots else 0
        #: One row per tree: tree and digest, its root.
        self.roots = nodes.select("tree", "digest")

    def _pivot(self, nodes: DataFrame) -> DataFrame:
        """One row for each run of ``slots`` nodes, with a column for each of them."""
        slot = F.col("pos") % self.slots
        return nodes.groupBy("tree", F.floor(F.col("pos") / self.slots).alias("block")).agg(
            F.max("size").alias("size0"),
            *[F.first(F.when(slot == i, F.struct("digest", "item")), ignorenulls=True).alias(f"slot{i}")
              for i in range(self.slots)])

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """The nodes of every level above the slots: ``node1_0`` and so on, and the tree's size at each level."""
        rows = rows.withColumns({f"node0_{i}": F.col(f"slot{i}.digest") for i in range(self.slots)})
        for level in range(self.height):
            size, parents = F.col(f"size{level}"), {f"size{level + 1}": F.ceil(F.col(f"size{level}") / self.fanout)}
            for p in range(self.slots // self.fanout ** (level + 1)):
                run = self._run(level, p)
                # A tree's last node is its root and isn't hashed again.
                parents[f"node{level + 1}_{p}"] = F.when(run[0].isNotNull(), F.when(
                    size > 1, F.sha2(F.concat_ws("", *run), 256)).otherwise(run[0]))
            rows = rows.withColumns(parents)
        return rows

    def _run(self, level: int, parent: int) -> list[Column]:
        return [F.col(f"node{level}_{parent * self.fanout + k}") for k in range(self.fanout)]

    def _siblings(self, slot: int) -> Column:
        """The hashes left and right of a slot's way up through its row, level by level."""
        steps = []
        for level in range(self.height):
            parent, own = divmod(slot // self.fanout ** level, self.fanout)
            run = self._run(level, parent)
            steps.append(F.struct(F.concat_ws("", *run[:own]).alias("left"), F.concat_ws("", *run[own + 1:]).alias("right")))
        levels = sum((F.col(f"size{level}") > 1).cast("int") for level in range(self.height))
        return F.slice(F.array(*steps), F.lit(1), levels)

    def proofs(self, roots: DataFrame) -> DataFrame:
        """One row per leaf: tree, digest, item, ``proof`` and the other columns of ``roots``.

        ``roots`` has one row per tree with the column ``proof``, which continues
        each leaf's own: an array of the hashes left and right of its way up.
        """
        extra = [c for c in roots.columns if c not in ("tree", "proof")]
        above = roots.withColumn("block", F.lit(0).cast("long"))
        for rows in reversed(self.rows):
            # No array is empty. ``explode`` would have the optimizer check that with a
            # filter that repeats every hash above.
            slots = F.array(*[F.struct(
                F.lit(i).alias("i"), F.col(f"slot{i}.digest").alias("digest"), F.col(f"slot{i}.item").alias("item"),
                self._siblings(i).alias("steps")) for i in range(self.slots)])
            down = self._hashed(rows).select("tree", "block", F.filter(slots, lambda s: s["digest"].isNotNull()).alias("s"))
            above = down.join(above, ["tree", "block"]).select("tree", "block", "proof", *extra, F.explode_outer("s").alias("s")).select(
                "tree", (F.col("block") * self.slots + F.col("s.i")).alias("block"), "s.digest", "s.item",
                F.concat("s.steps", "proof").alias("proof"), *extra)
            leaves, above = above, above.drop("digest", "item")
        return leaves.drop("block")


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling hashes of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def with_manifest(docs: DataFrame, leaf: Column, group_col: str = "lang", id_col: str = "doc_id",
                  keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns of ``keep``.

    Groups are ordered by UTF-8 bytes, null first, and their leaves by id, null
    first. Rows that repeat an id are ordered by their leaf, so equal rows have
    equal leaves side by side and each keeps a proof of its own. A null or empty
    value has a leaf like any other; an empty table gives no rows. ``keep`` names
    further values to carry along, computed from ``docs``.
    """
    group = quoted(group_col).cast("string")
    leaves = _stored(docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), leaf.alias("digest"),
        F.struct(quoted(id_col).alias("id"), *[c.alias(n) for n, c in (keep or {}).items()]).alias("item")), "manifest-leaves")
    trees = HashTrees(in_order(leaves.withColumn("_id", F.col("item.id")), ["_id", "digest"]).drop("_id"), fanout)
    groups = trees.roots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("item"))
    top = HashTrees(in_order(groups.withColumn("_name", F.col("item.tree")), ["_name"]).drop("_name"), fanout)
    none = F.array().cast("array<struct<left:string,right:string>>")
    if not trees.rows:  # no documents, so no tree
        found = leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), none.alias("proof"))
    else:
        subroots = top.proofs(top.roots.select("tree", F.col("digest").alias("root"), none.alias("proof"))).select(
            F.col("item.tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
        found = trees.proofs(_stored(subroots, "manifest-groups"))
    return found.select(F.col("item.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        *[F.col("item")[n].alias(n) for n in keep or {}])


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof and root of every document, and whether its current row still leads to the root.

    To show that changes are found, the rows of every seventh document (by a
    checksum of its id) are checked with one character more than they had.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    now = {**{c: F.col(c) for c in FIELDS}, "n_chars": F.col("n_chars") + 1}
    leaf = leaf_digest([F.col(c) for c in FIELDS])
    found = with_manifest(docs, leaf, keep={"now": F.when(changed, leaf_digest([now[c] for c in FIELDS]))})
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.coalesce("now", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
