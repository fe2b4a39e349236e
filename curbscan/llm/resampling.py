"""Resampling documents towards a target distribution.

Words and word pairs are hashed into buckets. A bucket's gain is the logarithm of
how much more frequent it is in the target texts than in the documents, and a
document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, each
with a chance that follows its weight.

Features are hashed in bulk: distinct ones of equal length form the rows of a
matrix of bytes, whose CRC-32 checksums are brought forward column by column.
Each text is hashed once; its buckets are stored, as both the counts over
all documents and the weights need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from curbscan.llm.texts import quoted, with_text_columns
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table

#: Bytes that belong to words: digits, letters and every byte of a non-ASCII character. A-Z become a-z.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
#: Features hashed at once, which bounds memory for texts of any length.
_CHUNK = 1 << 18


def _crc_table() -> np.ndarray:
    """CRC-32 of each single byte, by the reflected polynomial of zlib and PNG."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(features), np.uint32)
    ends = np.flatnonzero(np.diff(lengths[order], append=-1)) + 1
    for rows in np.split(order, ends[:-1]):
        if not len(rows):
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in rows.tolist()]), np.uint8).reshape(len(rows), -1)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def text_words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def features(words: list[bytes], longest: int = 2) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space."""
    runs = [map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1)]
    return list(chain(words, *runs))


def feature_buckets(found: Iterable[bytes], buckets: int) -> np.ndarray:
    """The bucket of every feature, repeats included."""
    hashed, rest = [np.empty(0, "<u4")], iter(found)
    while chunk := list(islice(rest, _CHUNK)):
        distinct = dict.fromkeys(chunk)
        numbers = (checksums(list(distinct)) % np.uint32(buckets)).astype("<u4")
        distinct.update(zip(distinct, range(len(distinct))))
        hashed.append(numbers[np.fromiter(map(distinct.__getitem__, chunk), np.int64, len(chunk))])
    return np.concatenate(hashed)


def with_buckets(docs: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 2) -> DataFrame:
    """The columns of ``docs`` but the text, with ``n_words`` and ``buckets``: packed, four bytes for each feature.

    Features of many texts are hashed together, as that is what makes long matrices.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            words, sizes = [], []

            def of(text: pa.Scalar) -> list[bytes]:
                own = text_words(text.as_py())
                found = features(own, longest)
                words.append(len(own))
                sizes.append(len(found))
                return found

            packed = feature_buckets(chain.from_iterable(map(of, texts)), buckets).tobytes()
            ends = (4 * np.cumsum([0, *sizes])).tolist()
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(
                [packed[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["n_words", "buckets"])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    parse = F.arrow_udf(run, "n_words long, buckets binary").asNondeterministic()
    kept = [quoted(c) for c in docs.columns if c != text_col]
    return docs.select(*kept, parse(quoted(text_col)).alias("_hashed")).select(*kept, "_hashed.n_words", "_hashed.buckets")


def bucket_counts(hashed: DataFrame, buckets: int) -> dict[int, int]:
    """How often each bucket occurs in all rows of ``with_buckets``. At most ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer() or b"", "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    parts = hashed.select("buckets").mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """Each bucket's log ratio of target to source frequency in thousandths, one occurrence added to every bucket."""
    s, t = sum(source.values()) + buckets, sum(target.values()) + buckets
    return np.array([math.floor(1000 * math.log((target.get(b, 0) + 1) * s / ((source.get(b, 0) + 1) * t)))
                     for b in range(buckets)], np.int64)


def with_weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``hashed`` with ``n_features`` and ``weight``, the mean gain of a row's features rounded down (none: 0)."""
    shared = hashed.sparkSession.sparkContext.broadcast(gains)

    def weigh(packed: bytes | None) -> dict:
        found = np.frombuffer(packed or b"", "<u4")
        return {"n_features": len(found), "weight": int(shared.value[found].sum()) // max(len(found), 1)}

    return with_text_columns(hashed, "buckets", StructType().add("n_features", LongType()).add("weight", LongType()),
                             lambda: weigh)


def gumbel(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the id and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighted: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``weighted`` with ``rank``: 1, 2, 3... for the drawn ``percent`` of eligible rows with the highest ``score``.

    Ties go to the smaller ``id``. Scores are whole thousandths of bounded logarithms,
    so they have some ten thousand values at most, whatever the number of rows:
    their histogram gives the last score that is drawn and the ranks at which each
    score begins, and only drawn rows are sorted, score by score.
    """
    eligible = F.coalesce(eligible & F.col("score").isNotNull(), F.lit(False))
    scores = weighted.filter(eligible).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = scores.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_before"),
                           F.floor(F.sum("count").over(everything.orderBy(F.desc("score"))) * percent / 100).alias("_quota"))
    starts = starts.filter(F.col("_before") < F.col("_quota")).withColumn("_eligible", F.lit(True))
    placed = weighted.withColumn("_eligible", eligible).join(F.broadcast(starts), ["_eligible", "score"], "left")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    names = weighted.columns
    drawn = placed.filter(F.col("_quota").isNotNull()).select(*names, place.alias("rank"), "_quota")
    return drawn.select(*names, F.when(F.col("rank") <= F.col("_quota"), F.col("rank")).cast("long").alias("rank")).unionByName(
        placed.filter(F.col("_quota").isNull()).select(*names, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 25,
             min_words: int = 20, buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).

    ``target`` has a column called ``text_col``. Of the documents with at least
    ``min_words`` words, ``percent`` are drawn (rounded down), the same ones in each
    run. Null and empty texts have no features, weight 0 and are never drawn, nor is
    a row without an id, whose score is null. Rows that repeat an id are drawn side
    by side. An empty table gives no rows, and without target texts every bucket
    counts as equally wanted.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "feature-buckets")
    with_buckets(docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text")), "text", buckets, longest).write.parquet(path)
    hashed = spark.read.parquet(path)
    wanted = with_buckets(target.select(quoted(text_col).alias("text")), "text", buckets, longest)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets), buckets)
    path = new_work_path(spark, "weights")
    (with_weights(hashed, gains).drop("buckets").withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
     .write.parquet(path))
    return draw(spark.read.parquet(path), F.col("n_words") >= min_words, percent).withColumnRenamed("id", id_col)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a quarter of the documents with 20 words or more, so that they resemble the benchmark's texts."""
    found = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
