"""Hash trees against a plain version that builds them list by list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from curbscan.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """The root, and for each node the hashes left and right of its way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), fanout)
        for a in starts:
            run = nodes[a:a + fanout]
            for k in range(len(run)):
                for i in below[a + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, below = [sha(*nodes[a:a + fanout]) for a in starts], [sum(below[a:a + fanout], []) for a in starts]
    return nodes[0], paths


def plain(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([h for *_, h in sorted(groups[g])], fanout) for g in names]
    root, tops = tree([t[0] for t in trees], fanout)
    return sorted((h, subroot, root, tuple(p + top)) for g, (subroot, paths), top in zip(names, trees, tops)
                  for (*_, h), p in zip(sorted(groups[g]), paths))


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_proofs_equal_a_plain_tree(spark, fanout):
    # Made-up rows: a group of 75 leaves, one of 8, one of 1; null and repeated ids, repeated rows, odd texts.
    rows = [(i, "long", f"text {i}") for i in range(70)] + [(3, "long", "text 3")] * 2 + [(3, "long", "other")]
    rows += [(None, "long", None), (None, "long", "x")] + [(i * 7, None, "é🙂" * i) for i in range(8)] + [(5, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("clash"))
    fields = [F.col(c) for c in ("doc_id", "lang", "text")]
    found = manifest.with_manifest(docs, manifest.leaf_digest(fields), fanout=fanout)
    got = sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in found.collect())
    assert got == plain(rows, fanout)
    assert found.filter(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_an_empty_table_has_no_leaves_and_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    digest = manifest.leaf_digest([F.col("text")])
    assert manifest.with_manifest(docs.limit(0), digest).count() == 0
    row, = manifest.with_manifest(docs, digest).collect()
    assert row.leaf == row.subroot == row.root == leaf(("a",)) and row.proof == []


def test_only_changed_documents_fail_their_check(spark, sf0001):
    found = manifest.document_manifest(spark, sf0001)
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    changed = docs.filter((F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull())
    bad = {r.doc_id for r in found.filter("not verified").collect()}
    assert bad == {r.doc_id for r in changed.collect()} != set()
    assert found.count() == docs.count() and found.select("root").distinct().count() == 1
