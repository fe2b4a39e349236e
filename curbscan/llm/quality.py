"""Quality verdicts from rule statistics and an isolation forest.

Every text gets the statistics that quality rules look at: length, symbols,
repeated lines and repeated passages. Two fixed rules reject texts outright. Of
the rest, texts that repeat more than labelled good ones do are rejected, and an
isolation forest judges their style: random splits separate an unusual document
from good ones after few steps, and the threshold on that path length comes
from labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscan.llm.texts import quoted, with_text_columns, words
from curbscan.session import ensure_checkpoint_dir
from curbscan.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Least share of labelled good texts that is kept.
KEEP_GOOD = 0.99
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")


def repeated_words(found: list[bytes], window: int = 5) -> int:
    """Words inside ``window``-word sequences that occur at least twice in the text."""
    windows = list(zip(*(found[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, total = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def rule_statistics(text: str | None) -> dict[str, int]:
    """The statistics named by ``STATISTICS``; all are 0 for a null or empty text."""
    text = text or ""
    found = words(text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    return dict(zip(STATISTICS, (
        len(found), len(b"".join(found).decode()), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(found), sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")), len(lines))))


def with_rule_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``STATISTICS`` for each whole text."""
    return with_text_columns(docs, text_col, StructType.fromDDL(", ".join(f"{s} bigint" for s in STATISTICS)),
                             lambda: rule_statistics)


def features(stats: pd.DataFrame) -> np.ndarray:
    """What the forest looks at: word length, symbols and capitals, free of a text's length.

    Repeats have a limit of their own, see ``repetition``: most texts have none,
    so that beside them the forest would separate bad texts less well.
    """
    s = {c: stats[c].to_numpy(np.float64) for c in STATISTICS}
    n, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack([chars / n, np.log1p(100 * s["n_symbols"] / n), s["n_upper"] / chars])


def repetition() -> Column:
    """Thousandths of a text that are repeated: its lines or its words in repeated passages, whichever are more."""
    def share(part, whole):
        return F.ceil(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return F.greatest(share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"))


def repetition_limit(known: DataFrame, keep_good: float) -> int:
    """The least ``repetition`` that at least ``keep_good`` of the good rows stay within."""
    return known.filter("good").select(repetition().alias("r")).agg(
        F.expr(f"percentile_disc({keep_good}) within group (order by r)")).first()[0]


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


class IsolationForest:
    """Random binary trees over bounded subsamples, stored as arrays with one row per tree."""

    def __init__(self, rows: np.ndarray, trees: int = 100, subsample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = min(subsample, len(rows))
        self.depth, self.scale = max(1, int(np.ceil(np.log2(max(size, 2))))), float(_expected_path(size)) or 1.0
        nodes = 2 ** (self.depth + 1)
        self.feature = np.full((trees, nodes), -1)
        self.cut, self.path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            self._grow(rng, tree, 1, 0, rows[rng.choice(len(rows), size, replace=False)])

    def _grow(self, rng, tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            self.path[tree, node] = depth + _expected_path(len(rows))
            return
        f = rng.choice(spread)
        cut = rng.uniform(rows[:, f].min(), rows[:, f].max())
        self.feature[tree, node], self.cut[tree, node] = f, cut
        low = rows[:, f] <= cut
        self._grow(rng, tree, 2 * node, depth + 1, rows[low])
        self._grow(rng, tree, 2 * node + 1, depth + 1, rows[~low])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, between 0 and 1: the shorter its paths, the higher."""
        total, all_rows = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f >= 0, 2 * node + (rows[all_rows, f] > cut[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.scale)


def with_anomaly(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """``stats`` with the column ``anomaly``, the forest's score."""
    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features(rows)))

    return stats.withColumn("anomaly", score(F.struct(*STATISTICS)))


def anomaly_threshold(scored: DataFrame, keep_good: float = KEEP_GOOD) -> float:
    """Score above which a document is rejected, from all labelled rows (``anomaly``, ``good``).

    Among thresholds that keep at least ``keep_good`` of the good rows it is the
    one that best separates good from bad. Scores are counted in steps of 0.001,
    so the summary's size doesn't depend on the number of rows.
    """
    step = F.ceil(F.col("anomaly") * 1000).cast("int").alias("step")
    counts = scored.groupBy(step).agg(F.sum(F.col("good").cast("long")).alias("good"),
                                      F.sum((~F.col("good")).cast("long")).alias("bad")).toPandas()
    counts = counts.set_index("step").reindex(range(1001), fill_value=0).fillna(0).cumsum()
    good, bad = (counts[c] / max(counts[c].iloc[-1], 1) for c in ("good", "bad"))
    return float((good - bad).where(good >= keep_good).idxmax()) / 1000


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  good_col: str = "quality", train_rows: int = 20_000, bad_share: float = 0.01,
                  min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: its id, the statistics, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` marks known documents in ``good_col`` (1 good, 0 bad; null is
    ignored). The forest is grown on at most ``train_rows`` good ones and a
    ``bad_share`` of bad ones, few enough to stay anomalies; the threshold counts
    all labelled ones that pass the fixed rules. It and the limit on repetition
    may each reject half of the good ones that ``KEEP_GOOD`` gives up. Without a good
    label among them only the fixed rules decide and ``anomaly`` is null. Null
    and empty texts have no words and fail. Repeated rows give repeated rows,
    and further input columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    stats = (with_rule_statistics(docs.select(quoted(id_col).alias("_id"), quoted(text_col).alias("_text")), "_text")
             .drop("_text").withColumn("base_failed", (n < min_words) | (100 * repeats > max_repeat_percent * n))
             .checkpoint())
    known = labels.filter(quoted(good_col).isNotNull()).select(
        quoted(id_col).alias("_id"), (quoted(good_col) == 1).alias("good"))
    known = stats.filter(~F.col("base_failed")).join(known, "_id")
    shuffled = known.orderBy(F.xxhash64("_id"), *STATISTICS)
    good = shuffled.filter("good").limit(train_rows).toPandas()
    if len(good):
        bad = shuffled.filter("not good").limit(math.ceil(bad_share * len(good))).toPandas()
        forest = IsolationForest(features(pd.concat([good, bad])))
        keep = (1 + KEEP_GOOD) / 2
        limit, most_repeated = anomaly_threshold(with_anomaly(known, forest), keep), repetition_limit(known, keep)
        judged = with_anomaly(stats, forest).withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") <= limit) & (repetition() <= most_repeated))
    else:
        judged = stats.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    return judged.withColumnRenamed("_id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document, calibrated on the labels table."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "anomaly")
