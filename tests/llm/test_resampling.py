"""Weights and draws against a plain version of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from curbscan.llm import resampling


def plain(docs, target, percent=25, buckets=10_000):
    def hashed(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    rows = [(i, *hashed(t)) for i, t in docs]
    s, t = Counter(b for *_, f in rows for b in f), Counter(b for x in target for b in hashed(x)[1])
    ratio = (sum(s.values()) + buckets) / (sum(t.values()) + buckets)
    out = []
    for i, n, found in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * ratio / (s[b] + 1))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


def test_checksums_equal_zlib():
    rng = random.Random(1)
    found = [rng.randbytes(rng.randint(0, 40)) for _ in range(3000)] + [b"x" * 100_000]
    assert resampling.checksums(found).tolist() == [zlib.crc32(f) for f in found]
    assert resampling.checksums([]).tolist() == []


def test_draws_equal_a_plain_version(spark, monkeypatch):
    rng = random.Random(2)
    # Made-up texts; a small chunk size lets most of them span several.
    monkeypatch.setattr(resampling, "_CHUNK", 16)
    docs = [(i, " ".join(rng.choices(["Été", "a", "B", "cc", "d-d", "7", "ſ", "漢字"], k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \x00 . "), (1003, "Word " * 30_000)]
    target = ["a b cc", "cc cc Été", None]
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' score", "'y' rank"),
                                spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == plain(docs, target)


def test_rows_without_an_id_are_never_drawn_and_repeats_stay(spark):
    docs = spark.createDataFrame([(None, "w " * 30)] * 3 + [(1, "w " * 30)] * 2, "doc_id long, text string")
    target = docs.select("text").limit(0)
    found = resampling.resample(docs, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in found) == [(0, 0)] * 3 + [(1, 1), (1, 2)]
    assert resampling.resample(docs.limit(0), target).count() == 0


def test_documents_like_the_target_are_drawn_more_often(spark, sf001):
    found = resampling.resampled_documents(spark, sf001)
    drawn, left = (found.filter(f"rank is {r} null").agg({"weight": "avg"}).first()[0] for r in ("not", ""))
    assert drawn > left
    ranks = sorted(r.rank for r in found.filter("rank is not null").collect())
    assert ranks == list(range(1, len(ranks) + 1))
