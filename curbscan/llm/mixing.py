"""Mixing sources to target weights.

Each source gets a share of all words by its weight, but at most a few times its
own size. A document's hash decides whether it is taken once more or not: sums
of words by source and hash bucket give, for every source, the bucket in which
its budget runs out, and only that bucket is summed again in finer steps. The
mix is then a filter on the hash, without sorting or ranking documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscan.llm.texts import quoted
from curbscan.session import new_work_path
from curbscan.sources.tables import read_table

#: Bits of the hash that choose a bucket, and a step within it.
BUCKET_BITS = 12
_STEPS = 1 << BUCKET_BITS


def word_count(text: Column) -> Column:
    """Number of runs without space, tab or line-break characters (9 to 13); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash(id_col: str, level: int) -> Column:
    """The ``level``-th group of ``BUCKET_BITS`` bits of a document's hash."""
    return F.shiftrightunsigned(F.xxhash64(quoted(id_col), F.lit("mix")), 64 - BUCKET_BITS * level).bitwiseAND(
        _STEPS - 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``sizes`` (``_source``, ``source_size``) with each source's ``target`` size.

    Weights repeat over the sources in code point order, null last. Targets add
    up to the total size. A target stops at ``max_repeats`` times its source's
    size and the rest is shared out again by weight. In order of size per weight
    the stopped sources come first, so running sums find them in one pass. One
    row per source is ordered here, never documents.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_repeats
    by_ratio = Window.orderBy(F.col("_full") / F.col("_weight"), "_rank")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_total") - F.coalesce(F.sum("_full").over(before), F.lit(0))
    open_weight = F.sum("_weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = (ranked.withColumn("_weight", weight).withColumn("_full", full)
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_capped", F.col("_full") * open_weight <= left * F.col("_weight")))
    taken = F.sum(F.when(F.col("_capped"), F.col("_full")).otherwise(0)).over(everything)
    shared = F.sum(F.when(~F.col("_capped"), F.col("_weight")).otherwise(0)).over(everything)
    return capped.withColumn("target", F.when(F.col("_capped"), F.col("_full").cast("double")).otherwise(
        (F.col("_total") - taken).cast("double") * F.col("_weight") / shared)).select("_source", "source_size", "target")


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per source: size, target, whole copies of each document, and where one more copy ends.

    ``sized`` has ``_source``, ``size``, ``_bucket`` and ``_step``. Documents whose
    (bucket, step) lies below (``cut_bucket``, ``cut_step``) get one more copy.
    """
    buckets = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("_sum"))
    sizes = buckets.groupBy("_source").agg(F.sum("_sum").alias("source_size"))
    size, target = F.col("source_size"), F.col("target")
    plan = (source_targets(sizes, weights, max_repeats)
            .withColumn("copies", F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int"))
            .withColumn("_budget", target - F.col("copies") * size))
    plan = plan.select(F.struct("_source").alias("_key"), "source_size", "target", "copies", "_budget")

    in_order = Window.partitionBy("_key").orderBy("_bucket")
    edge = (buckets.withColumn("_key", F.struct("_source")).join(plan.select("_key", "_budget"), "_key")
            .withColumn("_upto", F.sum("_sum").over(in_order))
            .filter((F.col("_upto") > F.col("_budget")) & (F.col("_upto") - F.col("_sum") <= F.col("_budget")))
            .select("_key", "_bucket", (F.col("_budget") - F.col("_upto") + F.col("_sum")).alias("_rest")))
    # In the boundary bucket, cut after the step whose running sum is nearest to the rest.
    steps = (sized.withColumn("_key", F.struct("_source")).join(edge, ["_key", "_bucket"])
             .groupBy("_key", "_bucket", "_rest", "_step").agg(F.sum("size").alias("_sum"))
             .withColumn("_upto", F.sum("_sum").over(Window.partitionBy("_key").orderBy("_step"))))
    cut = steps.groupBy("_key", "_bucket", "_rest").agg(
        F.min(F.struct(F.abs(F.col("_upto") - F.col("_rest")).alias("off"), (F.col("_step") + 1).alias("step"))).alias("_best"))
    cut = cut.select("_key", F.col("_bucket").alias("cut_bucket"),
                     F.when(F.col("_best.off") < F.col("_rest"), F.col("_best.step")).otherwise(0).alias("cut_step"))
    return plan.join(cut, "_key", "left").select(
        "_key", "source_size", "target", "copies", F.coalesce("cut_bucket", F.lit(0)).alias("cut_bucket"),
        F.coalesce("cut_step", F.lit(0)).alias("cut_step"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Sizes are words of whole texts; null and empty texts have none. Rows without
    a source form a source of their own. The choice depends on ids alone, so
    reruns agree and rows that repeat an id are treated alike. An empty table
    gives no rows; input columns with the names above are replaced.
    """
    spark = docs.sparkSession
    names = ("size", "source_size", "target", "copies")
    kept = [quoted(c) for c in docs.columns if c not in names]
    keys = [F.struct(quoted(source_col).alias("_source")).alias("_key"), word_count(quoted(text_col)).alias("size"),
            _hash(id_col, 1).alias("_bucket"), _hash(id_col, 2).alias("_step")]
    # Both small tables are written, which cuts lineage and gives joins their true size.
    sized_path, plan_path = new_work_path(spark, "mix-sizes"), new_work_path(spark, "mix-plan")
    docs.select(*keys).select("_key._source", "size", "_bucket", "_step").write.parquet(sized_path)
    mixing_plan(spark.read.parquet(sized_path), weights, max_repeats).coalesce(1).write.parquet(plan_path)
    more = F.struct("_bucket", "_step") < F.struct("cut_bucket", "cut_step")
    return (docs.select(*kept, *keys).join(spark.read.parquet(plan_path), "_key")
            .withColumn("copies", F.col("copies") + more.cast("int")).select(*kept, *names))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target size."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    mixed = mix_sources(docs, **options).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[quoted(c) for c in docs.columns])
