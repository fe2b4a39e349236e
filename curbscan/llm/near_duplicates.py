"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. Two texts are linked
when their fingerprints differ in at most ``max_distance`` bits, and linked
texts form components. Fingerprints are cut into more blocks than that, so a
close pair agrees in several blocks; the join key is every possible choice of
the blocks that must agree, which keeps unrelated fingerprints apart at any
corpus size.

Only distinct fingerprints are joined, so exact copies cost nothing. Within one
key a spanning forest of the links is kept instead of all pairs: components stay
the same and a large group of near copies yields fewer links than members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from curbscan.llm.texts import lower_words, quoted, with_text_columns
from curbscan.operators.network import connected_components
from curbscan.session import ensure_checkpoint_dir
from curbscan.sources.tables import read_table

#: XXH64 seed of the shingle hashes.
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles, as a signed 64-bit number.

    A bit is set when more than half of the shingle hashes have it. A text with
    fewer words than a shingle counts as one shingle; without words it is 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` of every whole text; see ``fingerprint``."""
    return with_text_columns(docs, text_col, StructType().add("fingerprint", LongType()),
                             lambda: lambda text: {"fingerprint": fingerprint(text, shingle_words)})


def block_masks(max_distance: int, spare_blocks: int = 3) -> list[int]:
    """Bit masks of which any pair within ``max_distance`` agrees on at least one.

    The 64 bits are cut into ``max_distance + spare_blocks`` blocks. That many
    differing bits touch at most ``max_distance`` blocks, so the others agree.
    """
    n = max_distance + spare_blocks
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare_blocks)]


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all pairs within ``max_distance`` bits do.

    Each value is compared only with those not reached yet, so a dense group is
    used up by its first few members.
    """
    left, right, rest = [], [], values
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for value in reached.pop():
                close = np.bitwise_count(rest ^ value) <= max_distance
                if close.any():
                    near, rest = rest[close], rest[~close]
                    left.append(np.full(len(near), value))
                    right.append(near)
                    reached.append(near)
    empty = np.empty(0, values.dtype)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(segment_a, segment_b): links connecting all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one column, ``fingerprint``, of distinct values. The
    values under one key differ only in the blocks outside it, so near copies
    of one text fill a key with thousands of values, not with a share of the corpus.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_distance)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks)]))
    keyed = fingerprints.select(keys.alias("k"), "fingerprint").select("k.mask", "k.bits", "fingerprint")
    shared = keyed.groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members")).filter(
        F.size("members") > 1).select("members")

    def link(batches):
        for batch in batches:
            for members in batch["members"]:
                a, b = spanning_links(np.asarray(members, np.int64), max_distance)
                if len(a):
                    yield pd.DataFrame({"segment_a": a, "segment_b": b})

    return shared.mapInPandas(link, "segment_a long, segment_b long").distinct()


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links,
    the document itself included. Null and empty texts share the fingerprint 0
    and are linked like any others. Rows with a null id keep their row and never
    name a component. An empty table gives no rows; further input columns are
    left out, and repeated rows give repeated rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs.select(quoted(id_col).alias(id_col), quoted(text_col).alias("_text")), "_text",
                               shingle_words).select(quoted(id_col), "fingerprint").checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(quoted(id_col)).alias("first_id")).checkpoint()
    links = fingerprint_links(nodes.select("fingerprint"), max_distance).checkpoint()
    linked = links.select(F.explode(F.array("segment_a", "segment_b")).alias("segment")).distinct()
    groups = connected_components(linked, links).select(F.col("segment").alias("fingerprint"), "component")
    members = nodes.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(quoted(id_col), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
