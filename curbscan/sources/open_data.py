"""Landed responses of the city open-data search API, flattened to road records.

Each landed row is one fetch of one page (``page_offset``) of a dataset. A page
is usable from its latest fetch that returned HTTP 200 with a readable JSON
body marked successful; bodies that are not valid JSON are quarantined, and
failed fetches are reported with their error message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_SCHEMA = ("struct<success:boolean, error:struct<message:string>, result:struct<records:array<struct<"
                 "_id:bigint, ID_TRC:bigint, NOM_VOIE:string, TYP_VOIE:string, SENS_CIR:int, CLASSE:int, "
                 "ARR_GCH:string>>>>")


class PageWithoutUsableFetch(RuntimeError):
    """A page has no successful, readable fetch, so the dataset would be incomplete."""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``readable`` (body is valid JSON) and the parsed body ``doc``."""
    return pages.withColumn("readable", F.try_parse_json("body").isNotNull()).withColumn(
        "doc", F.when(F.col("readable"), F.from_json("body", RECORD_SCHEMA)))


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Fetches whose body is not valid JSON (quarantine)."""
    return parsed.filter(~F.col("readable")).drop("doc", "readable")


def failed_fetches(parsed: DataFrame) -> DataFrame:
    """Readable fetches that did not succeed, with their error message."""
    ok = (F.col("http_status") == 200) & F.coalesce(F.col("doc.success"), F.lit(False))
    return parsed.filter(F.col("readable") & ~ok).select(
        "fetch_id", "resource_id", "page_offset", "fetched_at", "http_status", F.col("doc.error.message").alias("message"))


def road_records(pages: DataFrame) -> DataFrame:
    """One row per road record of the usable fetch of every page.

    Raises ``PageWithoutUsableFetch`` naming the latest error of any page that
    has no usable fetch.
    """
    parsed = parse_pages(pages)
    usable = parsed.filter((F.col("http_status") == 200) & F.col("readable") & F.coalesce(F.col("doc.success"), F.lit(False)))
    order = F.struct("fetched_at", "fetch_id")
    latest = usable.groupBy("resource_id", "page_offset").agg(F.max(order).alias("best"))
    missing = (parsed.select("resource_id", "page_offset").distinct()
               .join(latest, ["resource_id", "page_offset"], "left_anti"))
    gone = missing.join(failed_fetches(parsed), ["resource_id", "page_offset"], "left").groupBy(
        "resource_id", "page_offset").agg(F.max_by("message", F.struct("fetched_at", "fetch_id")).alias("message"))
    bad = gone.limit(5).collect()
    if bad:
        raise PageWithoutUsableFetch("; ".join(f"page {r['page_offset']}: {r['message']}" for r in bad))
    chosen = usable.join(latest, ["resource_id", "page_offset"]).filter(order == F.col("best"))
    recs = chosen.select("page_offset", "fetch_id", "fetched_at", F.explode("doc.result.records").alias("r"))
    recs = recs.select(
        F.col("r._id").alias("record_id"), F.col("r.ID_TRC").alias("id_trc"), F.col("r.NOM_VOIE").alias("nom_voie"),
        F.col("r.TYP_VOIE").alias("typ_voie"), F.col("r.SENS_CIR").alias("sens_cir"), F.col("r.CLASSE").alias("classe"),
        F.col("r.ARR_GCH").alias("arr_gch"), "page_offset", "fetch_id", "fetched_at")
    w = Window.partitionBy("record_id").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return recs.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk", "fetched_at")
