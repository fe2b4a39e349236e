"""Vendor feed files: landing CSV lines and conforming them to warehouse columns.

Landing reads every CSV file of a folder as text lines, keeps each line's file
and line number, and parses data lines with the file's own header so that
columns bind **by name**: files with reordered or missing columns land
correctly, which a single multi-file CSV scan (binding by position) would not
do. Zero-byte and header-only files contribute no rows.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbscan import schemas
from curbscan.functions import clean
from curbscan.functions import time as tfn
from curbscan.functions.udf import ship_by_value
from curbscan.settings import (FEED_A_NAME, FEED_A_NO, FEED_B_NAME, FEED_B_NO, FEED_B_VEHICLE,
                               LOCAL_TZ)
from curbscan.sources import fs

ship_by_value(__name__)

# A comma and the field after it. The possessive loops take no stack, so a quoted field may have any length.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def land_csv_texts(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Landed rows of CSV files held as text: one row per file, ``src_file`` and ``body``.

    Values bind to the columns of ``schema`` by the file's own header, so columns
    may come in any order, be missing (NULL) or be unknown (ignored). Empty fields
    are NULL; a value that its column's type can't hold stops the job.
    """
    def fields(line: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))
        return F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(
            f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))

    lines = F.split(F.regexp_replace("body", "^\ufeff", ""), "\r?\n")
    rows = (files.select("src_file", lines.alias("_lines")).withColumn("_names", fields(F.element_at("_lines", 1)))
            .select("src_file", "_names", F.posexplode("_lines").alias("_at", "_line"))
            .filter((F.col("_at") > 0) & (F.col("_line") != "")).withColumn("_fields", fields(F.col("_line"))))

    def value(field: T.StructField) -> Column:
        at = F.array_position("_names", F.lit(field.name)).cast("int")
        # Later filters may run before the header is dropped, and its names can't be cast.
        text = F.when((at > 0) & (F.col("_at") > 0), F.get("_fields", at - 1))
        return F.nullif(text, F.lit("")).cast(field.dataType).alias(field.name)

    return rows.select("src_file", (F.col("_at") + 1).cast("int").alias("src_line"), *map(value, schema.fields))


def land_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """Landed rows of every CSV file under ``folder``.

    Returns ``src_file`` (path relative to ``folder``), ``src_line`` (the
    header is line 1) and the columns of ``schema`` typed as declared; a
    column missing from a file's header is NULL for its rows.
    """
    root = folder.rstrip("/") + "/"
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower())
             .text(folder)
             .select(F.col("value"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq")))
    w = Window.partitionBy("_path").orderBy("_block", "_seq")
    lines = lines.withColumn("src_line", F.row_number().over(w).cast("int"))
    headers = lines.filter(F.col("src_line") == 1).select("_path", F.col("value").alias("_header"))
    data = lines.filter(F.col("src_line") > 1).join(headers, "_path")
    distinct_headers = [r["_header"] for r in headers.select("_header").distinct().collect()]
    typed = {f.name: f.dataType for f in schema.fields}
    parts = []
    for header in distinct_headers:
        names = [h.strip().strip('"') for h in header.split(",")]
        parse_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        parsed = data.filter(F.col("_header") == F.lit(header)).withColumn(
            "_row", F.from_csv(F.col("value"), parse_schema.simpleString()))
        cols = []
        for name, dtype in typed.items():
            cols.append((F.col("_row")[name] if name in names else F.lit(None)).cast(dtype).alias(name))
        parts.append(parsed.select(F.col("_path"), F.col("src_line"), *cols))
    if not parts:
        empty = T.StructType([*schemas.LANDED, *schema.fields])
        return spark.createDataFrame([], empty)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    rel = F.regexp_replace(F.col("_path"), "^" + _regex_escape(_uri(root)), "")
    return out.select(rel.alias("src_file"), "src_line", *typed.keys())


def _first_lines(path: str, block: int = 1 << 16) -> str:
    """A file's header and first data line; nothing beyond their block is read."""
    source, name = FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe=":/@"))
    text = b""
    with source.open_input_stream(name) as stream:
        while more := stream.read(block):
            text += more
            lines = text.lstrip(b"\r\n").split(b"\n")
            whole = [line for line in lines[1:-1] if line.strip(b"\r")]
            if whole:
                return b"\n".join([lines[0], whole[0]]).decode("utf-8", "replace")
    return text.decode("utf-8", "replace")


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files directly in ``folder``: ``path``, ``src_file`` and ``body``, their header and first data line.

    Only names are listed first; the two lines are then read file by file, by many tasks.
    """
    names = [n for n in fs.list_files(spark, folder) if n.endswith(".csv")]
    root = fs.qualified(spark, folder).rstrip("/")
    found = spark.createDataFrame([(f"{root}/{n}", n) for n in names], "path string, src_file string")

    def start(batches):
        for batch in batches:
            yield batch.assign(body=[_first_lines(p) for p in batch["path"]])

    return found.repartition(spark.sparkContext.defaultParallelism).mapInPandas(start, "path string, src_file string, body string")


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else "file:" + path


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def optional_column(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """``name`` when the input has it, otherwise a typed NULL."""
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def conform_feed_a(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Feed A rows in warehouse columns (no mark filter, run numbers or ids).

    ``TimestampUtc`` is the authoritative UTC wall time; date and hour are
    local. The landed ``src_file`` and ``src_line`` are kept.
    """
    instant = tfn.utc_wall_to_instant(F.col("TimestampUtc"))
    lat = clean.round_coordinate(F.col("Latitude"))
    lon = clean.round_coordinate(F.col("Longitude"))
    out = raw.select(
        F.col("src_file"), F.col("src_line"), F.col("TimestampUtc"),
        clean.vehicle_or_missing(F.col("PatrollerId")).alias("sk_d_vehicule"),
        instant.alias("horodatage_lecture"),
        lat.alias("latitude"), lon.alias("longitude"),
        clean.clean_plate(F.col("LicensePlate")).alias("plaque"),
        clean.decode_infraction(F.col("Infraction")).alias("ind_infraction"),
        optional_column(raw, "LicensePlateState").alias("province_plaque"),
    )
    local = tfn.instant_to_local_wall(F.col("horodatage_lecture"), tz)
    return out.select(
        "src_file", "src_line", "TimestampUtc", "sk_d_vehicule", "horodatage_lecture",
        tfn.wall_date(local).alias("date_lecture"), tfn.wall_hour(local).alias("heure_lecture"),
        "latitude", "longitude", clean.make_point(F.col("longitude"), F.col("latitude")).alias("geom_point"),
        "plaque", "ind_infraction", "province_plaque",
        F.lit(FEED_A_NO).cast("int").alias("no_techno"), F.lit(FEED_A_NAME).alias("techno"),
        F.lit(None).cast("string").alias("no_place_derivee"),
        F.lit(None).cast("string").alias("no_troncon_derive"),
        F.lit(None).cast("int").alias("cote_lecture"),
    )


def conform_feed_b(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Feed B rows in warehouse columns: local naive times read as ``tz``,
    scan side decoded, fixed vehicle and raw plates."""
    lat = clean.round_coordinate(F.col("LATITUDE"))
    lon = clean.round_coordinate(F.col("LONGITUDE"))
    return raw.select(
        F.col("src_file"), F.col("src_line"),
        F.lit(FEED_B_VEHICLE).alias("sk_d_vehicule"),
        tfn.local_wall_to_instant(F.col("TIME_SEEN"), tz).alias("horodatage_lecture"),
        tfn.wall_date(F.col("TIME_SEEN")).alias("date_lecture"),
        tfn.wall_hour(F.col("TIME_SEEN")).alias("heure_lecture"),
        lat.alias("latitude"), lon.alias("longitude"),
        clean.make_point(lon, lat).alias("geom_point"),
        F.col("PLATE").alias("plaque"),
        F.lit(FEED_B_NO).cast("int").alias("no_techno"), F.lit(FEED_B_NAME).alias("techno"),
        clean.decode_scan_side(F.col("SCAN_SIDE")).alias("cote_lecture"),
        F.lit(None).cast("int").alias("ind_infraction"),
        F.lit(None).cast("string").alias("province_plaque"),
        F.lit(None).cast("string").alias("no_place_derivee"),
        F.lit(None).cast("string").alias("no_troncon_derive"),
    )
