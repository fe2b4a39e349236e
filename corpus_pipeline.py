"""A corpus from raw documents to token ids.

``run`` applies five stages to the ``documents`` table. Each is written as
Parquet to the shared work folder and read back, so a lost executor repeats one
stage at most. All but the last return the columns they were given, whatever
further ones there are and whatever those are called.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscan.llm.language import UNDETERMINED, train_language_model, with_language
from curbscan.llm.mixing import mixed_documents
from curbscan.llm.near_duplicates import near_duplicate_components
from curbscan.llm.pieces import with_piece_ids
from curbscan.llm.secrets import with_secrets_redacted
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table


#: Columns that the stages use.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Hide further columns under names that no operator uses while ``stage`` runs, so that they come back unchanged."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in COLUMNS else f"_column{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)
    return run_stage


@keeps_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, which are null or have no letter, and fill in missing languages."""
    known = with_language(docs, train_language_model(docs)).filter(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred"))


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat an id are one document; if they differ, a checksum decides
    which row stays, the same one in every run. Rows without an id can't be
    named in a group and stay.
    """
    others = near_duplicate_components(docs).filter("doc_id != component_id").select("doc_id")
    rows = docs.filter("doc_id is not null").join(others, "doc_id", "left_anti")
    named = rows.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*COLUMNS)).alias("row")).select("row.*")
    return named.unionByName(docs.filter("doc_id is null"))


@keeps_columns
def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in the texts; every document stays."""
    return with_secrets_redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target sizes by leaving out or repeating documents."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every text, with the model in the folder named by TOKENIZER_DIR."""
    encoded = with_piece_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret removal", remove_secrets),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
