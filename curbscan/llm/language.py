"""Language identification of whole texts.

Texts become TF-IDF vectors of character n-grams, hashed into a fixed number of
features. A multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most
weights at zero, and a temperature fitted on rows kept from training turns its
scores into calibrated probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscan.llm.texts import quoted, with_text_columns
from curbscan.sources.tables import read_table

#: Hashed features, longest n-gram, and the characters hashed at a time.
FEATURES, LONGEST, SLICE = 1 << 15, 3, 1 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: The answer for texts without any letter.
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def ngram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text's lower-case character n-grams, and how often each occurs.

    Everything but letters counts as space; a text without letters has no features.
    """
    total = np.zeros(FEATURES, np.int64)
    text = (text or "").lower()
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE + LONGEST - 1].encode("utf-32-le"), np.uint32)
        codes = np.where(letters[codes], codes, 32).astype(np.uint64)
        if not (codes[:SLICE] != 32).any():
            continue
        for n in range(1, LONGEST + 1):
            grams = sum(codes[i:len(codes) - n + 1 + i] * _FACTORS[i] for i in range(n))[:SLICE]
            total += np.bincount((grams * _FACTORS[n - 1] >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(total)
    return found, total[found]


class LanguageModel:
    """Sparse multinomial logistic regression over TF-IDF features."""

    def __init__(self, languages: list[str], inverse_frequency: np.ndarray):
        self.languages, self.idf, self.temperature = languages, inverse_frequency, 1.0
        self.weights = np.zeros((FEATURES, len(languages)))

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit-length TF-IDF values of the features found."""
        values = (1 + np.log(counts)) * self.idf[found]
        return values / max(float(np.sqrt(values @ values)), 1e-12)

    def scores(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(found, counts) @ self.weights[found]

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scores = self.scores(found, counts) / self.temperature
        p = np.exp(scores - scores.max())
        return p / p.sum()

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, passes: int = 4,
            alpha: float = 1.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> None:
        """Follow the regularised leader, one row at a time."""
        z, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(passes):
            for (found, counts), target in zip(rows, targets):
                x, old = self.vector(found, counts)[:, None], self.weights[found]
                scores = (x * old).sum(axis=0)
                p = np.exp(scores - scores.max())
                gradient = x * (p / p.sum() - (np.arange(len(p)) == target))
                before, after = squares[found], squares[found] + gradient ** 2
                zf = z[found] + gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * old
                z[found], squares[found] = zf, after
                self.weights[found] = np.where(np.abs(zf) > l1, (np.sign(zf) * l1 - zf)
                                               / ((beta + np.sqrt(after)) / alpha + l2), 0.0)

    def calibrate(self, rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray) -> None:
        """Choose the temperature under which the targets of unseen rows are most likely."""
        scores = np.array([self.scores(*row) for row in rows])

        def loss(temperature: float) -> float:
            s = scores / temperature
            s -= s.max(axis=1, keepdims=True)
            return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), targets]).mean())

        self.temperature = float(min(np.geomspace(0.05, 10, 60), key=loss))


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", rows_per_language: int = 800) -> LanguageModel | None:
    """Train on at most ``rows_per_language`` texts of each language, chosen by a hash of their ids.

    Rows without a language or a letter don't count; None if no rows are left.
    Only the chosen ids are broadcast, and only hashed n-gram counts of their rows
    reach the session's own process; both are bounded by the number of languages.
    """
    letters = labelled.sparkSession.sparkContext.broadcast(letter_table())
    by_hash = Window.partitionBy("_lang").orderBy("_hash", "_id")
    named = (labelled.select(quoted(id_col).alias("_id"), quoted(lang_col).alias("_lang")).filter("_lang is not null")
             .withColumn("_hash", F.xxhash64("_id")))
    # The chosen rows have the lowest hashes, so only a few times as many as needed are
    # ranked, however common a language is. The bounds have one row per language; their
    # broadcast applies them before rows move.
    lowest = named.groupBy("_lang").agg((4.0 * rows_per_language / F.count("*") * 2.0 ** 64 - 2.0 ** 63).alias("_upto"))
    keys = (named.join(F.broadcast(lowest), "_lang").filter(F.col("_hash").cast("double") <= F.col("_upto"))
            .withColumn("_n", F.row_number().over(by_hash))
            .filter(F.col("_n") <= rows_per_language).select("_id").distinct())
    texts = (labelled.select(quoted(id_col).alias("_id"), quoted(text_col).alias("_text"),
                             quoted(lang_col).alias("_lang")).join(F.broadcast(keys), "_id"))

    def make():
        return lambda text: dict(zip(("found", "counts"), ngram_counts(text, letters.value)))

    schema = StructType.fromDDL("found array<int>, counts array<bigint>")
    sample = (with_text_columns(texts, "_text", schema, make).filter(F.size("found") > 0)
              .select("_lang", "found", "counts").orderBy(F.xxhash64("_id"), "_id", "_lang").toPandas())
    if sample.empty:
        return None
    rows = [(np.asarray(f), np.asarray(c)) for f, c in zip(sample["found"], sample["counts"])]
    languages = sorted(sample["_lang"].unique())
    targets = np.searchsorted(languages, sample["_lang"])
    seen = np.bincount(np.concatenate([f for f, _ in rows]), minlength=FEATURES)
    model = LanguageModel(languages, np.log((1 + len(rows)) / (1 + seen)) + 1)
    kept_back = np.arange(len(rows)) % 5 == 4
    model.fit([r for r, k in zip(rows, kept_back) if not k], targets[~kept_back])
    if kept_back.any():
        model.calibrate([r for r, k in zip(rows, kept_back) if k], targets[kept_back])
    return model


def with_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its calibrated probability ``score``, from the text alone.

    Null texts and texts without a letter get "und" and score 0, as does every
    text if there is no model. Input columns with these names are replaced.
    """
    # Plain arrays travel in the broadcast; the model is rebuilt in each task.
    state = model and (model.languages, model.idf, model.weights, model.temperature)
    shared = docs.sparkSession.sparkContext.broadcast((letter_table(), state))

    def make():
        letters, state = shared.value
        if state:
            own = LanguageModel(state[0], state[1])
            own.weights, own.temperature = state[2:]

        def predict(text):
            found, counts = ngram_counts(text, letters) if state else ((), ())
            if not len(found):
                return {"lang_pred": UNDETERMINED, "score": 0.0}
            p = own.probabilities(found, counts)
            return {"lang_pred": own.languages[int(p.argmax())], "score": float(p.max())}

        return predict

    return with_text_columns(docs, text_col, StructType.fromDDL("lang_pred string, score double"), make)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter by its id's checksum."""
    return F.crc32(quoted(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
