"""Road centrelines delivered as GeoJSON FeatureCollections of LineStrings.

Each file is one collection; features become rows with their properties as
columns and the LineString coordinates as a vertex list ``geometry``
(x = longitude, y = latitude, vertex order kept). For very large deliveries,
line-delimited features (one Feature per line) read without ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_road_features(spark: SparkSession, path: str, line_delimited: bool = False) -> DataFrame:
    """Road rows (properties + ``geometry`` vertex list) from GeoJSON at ``path``."""
    if line_delimited:
        features = spark.read.json(path)
    else:
        features = spark.read.option("multiLine", "true").json(path).select(F.explode("features").alias("f")).select("f.*")
    coords = F.col("geometry.coordinates")
    vertices = F.transform(coords, lambda c: F.struct(c[0].cast("double").alias("x"), c[1].cast("double").alias("y")))
    props = [F.col(f"properties.{name}").alias(name) for name in features.select("properties.*").columns]
    return features.select(*props, F.when(F.col("geometry.type") == F.lit("LineString"), vertices).alias("geometry"))
