"""Language-model scores of whole texts by deleted interpolation.

The model mixes maximum-likelihood estimates of n-grams of every length with a
uniform floor. How much each counts depends on how often the context was seen:
contexts fall into buckets by their frequency, and each bucket has its own
weights. These are learned by expectation-maximisation on a part of the training
texts whose own counts are deleted from the estimates.

Counts grow with the corpus, so they are never broadcast. Documents are packed
into blocks. A block asks for the counts of its distinct n-grams, split by key
range, and gets them back in the same order; a frequent n-gram appears once per
block, not once per use.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscan.llm.texts import lower_words, quoted
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table

#: Tokens of a block, after which it is closed at the end of a text.
BLOCK_TOKENS = 2_000_000
#: Distinct n-grams that one counting task should receive.
TASK_KEYS = 2_000_000
#: Roles of a text: scored only, trained on, or trained on and used to learn the weights.
SCORED, TRAINED, KEPT_BACK = 0, 1, 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, the lowest byte of all first, so that unused high bytes compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The integers of type ``kind`` that ``planes`` wrote."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def ngram_keys(tokens: np.ndarray, keys: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to ``order``, the 64-bit key of the n-gram that ends at each token.

    ``tokens`` index ``keys``; token 0 ends a text and also stands before its first word.
    Contexts don't reach beyond that.
    """
    words = keys[tokens]
    grams, start = [words], np.concatenate([[True], tokens[:-1] == 0])
    before = np.concatenate([keys[:1], words[:-1]])
    context = before
    for _ in range(order - 1):
        mixed = (context ^ (context >> np.uint64(29))) * _MIX
        grams.append((mixed ^ (mixed >> np.uint64(32))) * _MIX + words)
        context = np.where(start, context, np.concatenate([keys[:1], grams[-1][:-1]]))
    return grams


class TokenBlock:
    """Texts packed as numbers that stand for the block's distinct words."""

    def __init__(self):
        self.vocabulary = defaultdict(count(1).__next__)
        self.ids, self.roles, self.lengths, self.tokens, self.total = [], [], [], [], 0

    def add(self, key, role: int, text: str | None) -> None:
        found = np.fromiter(map(self.vocabulary.__getitem__, lower_words(text)), np.int32)
        self.ids.append(key)
        self.roles.append(role)
        self.lengths.append(len(found) + 1)
        self.tokens += [found, np.zeros(1, np.int32)]
        self.total += self.lengths[-1]

    def packed(self) -> pd.DataFrame:
        keys = np.fromiter((xxhash.xxh64_intdigest(w) for w in (b"", *self.vocabulary)), np.uint64)
        return pd.DataFrame({"ids": [self.ids], "roles": [self.roles], "lengths": [self.lengths],
                             "tokens": [planes(np.concatenate(self.tokens))], "keys": [keys.tobytes()]})


def pack_blocks(batches):
    """Turn rows (id, role, text) into blocks; kept-back texts get blocks of their own."""
    blocks: dict[bool, TokenBlock] = {}
    for batch in batches:
        for key, role, text in zip(batch["id"], batch["role"], batch["text"]):
            block = blocks.setdefault(role == KEPT_BACK, TokenBlock())
            block.add(key, role, text)
            if block.total >= BLOCK_TOKENS:
                yield blocks.pop(role == KEPT_BACK).packed()
    for block in blocks.values():
        yield block.packed()


def block_grams(block, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Role and length of a block's texts by token, and the n-gram keys of its tokens."""
    lengths = np.asarray(block.lengths)
    tokens, keys = from_planes(block.tokens, np.int32), np.frombuffer(block.keys, np.uint64)
    return np.repeat(np.asarray(block.roles), lengths), lengths, ngram_keys(tokens, keys, order)


def ask_counts(order: int, parts: int):
    """From each block, its distinct n-grams with their counts there, by key range."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(batches):
        for batch in batches:
            for block in batch.itertuples(index=False):
                roles, _, grams = block_grams(block, order)
                for n, keys in enumerate(grams, 1):
                    distinct, at = np.unique(keys, return_inverse=True)
                    trained = np.bincount(at[roles != SCORED], minlength=len(distinct)).astype(np.int32)
                    back = np.bincount(at[roles == KEPT_BACK], minlength=len(distinct)).astype(np.int32)
                    cuts = [0, *np.searchsorted(distinct, edges), len(distinct)]
                    rows = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pd.DataFrame({
                        "n": n, "part": [p for p, _, _ in rows], "block": block.block,
                        # Neighbours in order differ little, so their differences compress well.
                        "keys": [planes(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in rows],
                        "trained": [planes(trained[a:b]) for _, a, b in rows],
                        "back": [planes(back[a:b]) for _, a, b in rows]})

    return ask


def answer_counts(asked: pd.DataFrame) -> pd.DataFrame:
    """Sum one key range over all blocks and give each block the sums of its n-grams.

    ``others`` leaves out the kept-back texts.
    """
    keys = [np.cumsum(from_planes(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = {}
    for name in ("trained", "back"):
        values = np.concatenate([from_planes(v, np.int32) for v in asked[name]])
        sums[name] = np.bincount(at, values, len(distinct)).astype(np.int64)
    sums["others"] = sums["trained"] - sums.pop("back")
    ends = np.cumsum([len(k) for k in keys])
    answers = {name: [planes(s[at[e - len(k):e]]) for k, e in zip(keys, ends)] for name, s in sums.items()}
    # Each key is reported once per range, so these add up to the number of distinct n-grams.
    seen = [int((sums["trained"] > 0).sum())] + [0] * (len(keys) - 1)
    return pd.DataFrame({"n": asked["n"], "part": asked["part"], "block": asked["block"], "distinct_seen": seen, **answers})


def token_counts(block, answers: pd.DataFrame, order: int, column: str) -> list[np.ndarray]:
    """For each n, the count in ``column`` of the n-gram that ends at each token."""
    answers, found = answers.sort_values(["n", "part"]), []
    for n, keys in enumerate(block_grams(block, order)[2], 1):
        _, at = np.unique(keys, return_inverse=True)
        found.append(np.concatenate([from_planes(c, np.int64) for c in answers.loc[answers["n"] == n, column]])[at])
    return found


def estimates(counts: list[np.ndarray], ends: np.ndarray, total: float, texts: float) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates for n = 1, 2, ... and the context's frequency bucket.

    The context of an n-gram is the (n-1)-gram that ends one token earlier; before
    a text's first word it is the text end, seen once per text.
    """
    first = np.concatenate([[True], ends[:-1]])
    likely, bucket = [counts[0] / max(total, 1)], np.zeros(len(ends), np.int64)
    for shorter, longer in zip(counts, counts[1:]):
        context = np.where(first, texts, np.concatenate([[0], shorter[:-1]]))
        likely.append(np.divide(longer, context, out=np.zeros(len(ends)), where=context > 0))
        # Buckets of the longest context that was seen; powers of two, at most 60 for each length.
        bucket = np.where(context > 0, 64 * len(likely) + np.log2(np.maximum(context, 1)).astype(np.int64), bucket)
    return np.array(likely), bucket


def learn_weights(cells: pd.DataFrame, order: int, floor: float, rounds: int = 50) -> dict[int, np.ndarray]:
    """Mixture weights per bucket (floor first) that make the kept-back tokens most likely."""
    weights = {-1: np.full(order + 1, 1 / (order + 1))}
    for bucket, rows in [(-1, cells), *cells.groupby("bucket")]:
        p = np.column_stack([np.full(len(rows), floor), *(np.where(rows[f"q{n}"] < 0, 0.0, 2.0 ** (-rows[f"q{n}"] / 4))
                                                         for n in range(1, order + 1))])
        # One imagined token keeps every weight above zero.
        n, w = rows["tokens"].to_numpy(np.float64), np.full(order + 1, 1 / (order + 1))
        for _ in range(rounds if len(rows) else 0):
            share = p * w
            w = (n[:, None] * share / share.sum(axis=1, keepdims=True)).sum(axis=0) + 1 / (order + 1)
            w /= w.sum()
        weights[int(bucket)] = w
    return weights


def score_texts(docs: DataFrame, is_trained: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 2) -> DataFrame:
    """Score every text with a model learned from the rows where ``is_trained`` holds.

    Tokens are lower-cased words and one end per text. Returned per row: the id,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed single-token log10 probability) and ``score`` (the
    model's). Null and empty texts consist of their end. Repeated rows count as
    often as they occur. Without training rows only the uniform floor is left.
    """
    spark = docs.sparkSession
    id_type = docs.select(quoted(id_col)).schema[0].dataType.simpleString()
    # A tenth of the training texts, by a hash of the text's own id, teaches the weights.
    kept_back = F.pmod(F.xxhash64(quoted(id_col), F.lit("weights")), F.lit(10)) == 0
    role = F.when(~F.coalesce(is_trained, F.lit(False)), SCORED).when(kept_back, KEPT_BACK).otherwise(TRAINED)
    rows = docs.select(quoted(id_col).alias("id"), role.alias("role"), quoted(text_col).alias("text"))
    blocks_path, answers_path = new_work_path(spark, "token-blocks"), new_work_path(spark, "ngram-counts")
    (rows.mapInPandas(pack_blocks, f"ids array<{id_type}>, roles array<int>, lengths array<bigint>, "
                      "tokens binary, keys binary")
     .withColumn("block", F.monotonically_increasing_id())
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(blocks_path))
    # Ids are read back from files, so a repeated task finds the same blocks.
    blocks = spark.read.parquet(blocks_path)
    texts = blocks.select(F.explode(F.arrays_zip("roles", "lengths")).alias("t")).groupBy("t.roles").agg(
        F.count("*").alias("texts"), F.sum("t.lengths").alias("tokens")).collect()
    n_texts, n_tokens = ({r["roles"]: r[c] for r in texts} for c in ("texts", "tokens"))
    total = sum(n for role, n in n_tokens.items() if role != SCORED)
    trained_texts = sum(n for role, n in n_texts.items() if role != SCORED)
    parts = sum(n_tokens.values()) * order // TASK_KEYS + 1

    asked = blocks.select("block", "roles", "lengths", "tokens", "keys").mapInPandas(
        ask_counts(order, parts), "n int, part int, block bigint, keys binary, trained binary, back binary")
    answer = "n int, part int, block bigint, distinct_seen bigint, trained binary, others binary"
    (asked.repartition(parts * order, "n", "part").groupBy("n", "part").applyInPandas(answer_counts, answer)
     .write.option("compression", "zstd").parquet(answers_path))
    answers = spark.read.parquet(answers_path)
    distinct = answers.filter("n = 1").agg(F.sum("distinct_seen")).first()[0] or 0
    floor = 1 / (distinct + 1)

    def with_answers(blocks: DataFrame, columns: list[str], function, schema: str) -> DataFrame:
        own = answers.join(blocks.select("block"), "block", "left_semi").select("block", "n", "part", *columns)
        return blocks.groupBy("block").cogroup(own.groupBy("block")).applyInPandas(function, schema)

    def kept_back_cells(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Kept-back tokens by bucket and estimates in quarter powers of two: a table of bounded size."""
        row = next(block.itertuples(index=False))
        counts = token_counts(row, answers, order, "others")
        likely, bucket = estimates(counts, from_planes(row.tokens, np.int32) == 0,
                                   total - n_tokens.get(KEPT_BACK, 0), trained_texts - n_texts.get(KEPT_BACK, 0))
        steps = np.where(likely > 0, np.round(-4 * np.log2(np.maximum(likely, 1e-300))), -1).astype(np.int64)
        cells = pd.DataFrame({"bucket": bucket, **{f"q{n}": q for n, q in enumerate(steps, 1)}})
        return cells.groupby(list(cells.columns), as_index=False).size().rename(columns={"size": "tokens"})

    estimate_cols = [f"q{n}" for n in range(1, order + 1)]
    has_back = blocks.filter(F.array_contains("roles", KEPT_BACK))
    cells = with_answers(has_back, ["others"], kept_back_cells, ", ".join(f"{c} bigint" for c in ("bucket", *estimate_cols, "tokens")))
    cells = cells.groupBy("bucket", *estimate_cols).agg(F.sum("tokens").alias("tokens")).toPandas()
    weights = learn_weights(cells, order, floor)

    def scores(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples(index=False))
        lengths, trained = np.asarray(row.lengths), token_counts(row, answers, order, "trained")
        likely, bucket = estimates(trained, from_planes(row.tokens, np.int32) == 0, total, trained_texts)
        kinds, at = np.unique(bucket, return_inverse=True)
        w = np.array([weights.get(int(b), weights[-1]) for b in kinds])[at]
        mixed = w[:, 0] * floor + (w[:, 1:] * likely.T).sum(axis=1)
        base = np.log10((trained[0] + 0.5) / (total + 0.5 * (distinct + 1)))
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "id": row.ids, "n_tokens": lengths, "n_known": np.add.reduceat((trained[0] > 0).astype(np.int64), starts),
            "train_tokens": total, "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    result = with_answers(blocks, ["trained"], scores, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                          "base_score double, score double")
    return result.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed fifth by its id's checksum."""
    return F.crc32(quoted(id_col).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from those that aren't held out."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
