"""Declared schemas of the warehouse tables and the raw vendor feeds."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
COORD = T.DecimalType(12, 10)

# The reads warehouse, in stored column order.
READS = T.StructType([
    T.StructField("sk_f_lect", T.LongType(), False),
    T.StructField("sk_d_vehicule", T.StringType(), False),
    T.StructField("no_techno", T.IntegerType(), False),
    T.StructField("horodatage_lecture", T.TimestampType(), False),
    T.StructField("no_jour_lecture", T.IntegerType(), False),
    T.StructField("date_lecture", T.DateType(), False),
    T.StructField("heure_lecture", T.IntegerType(), False),
    T.StructField("latitude", COORD, False),
    T.StructField("longitude", COORD, False),
    T.StructField("geom_point", POINT, False),
    T.StructField("plaque", T.StringType(), False),
    T.StructField("techno", T.StringType(), False),
    T.StructField("no_place_derivee", T.StringType()),
    T.StructField("no_troncon_derive", T.StringType()),
    T.StructField("ind_infraction", T.IntegerType()),
    T.StructField("cote_lecture", T.IntegerType()),
    T.StructField("province_plaque", T.StringType()),
])
READS_COLUMNS = [f.name for f in READS.fields]
READS_REQUIRED = [f.name for f in READS.fields if not f.nullable]

# Columns that identify a read's content; copies differ only in id and day run.
READS_CONTENT = [c for c in READS_COLUMNS if c not in ("sk_f_lect", "no_jour_lecture")]

# The plate registry: one row per project and plate sent for owner lookup.
REGISTRY = T.StructType([
    T.StructField("id_plaque", T.LongType(), False),
    T.StructField("id_projet", T.IntegerType(), False),
    T.StructField("plaque", T.StringType(), False),
    T.StructField("rta", T.StringType()),
    T.StructField("udl", T.StringType()),
    T.StructField("plaque_est_valide", T.BooleanType()),
    T.StructField("municipalite", T.StringType()),
])
REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]

# Vendor feed A as written in its CSV files (header names).
FEED_A_CSV = T.StructType([
    T.StructField("TimestampLocal", T.TimestampNTZType()),
    T.StructField("TimestampUtc", T.TimestampNTZType()),
    T.StructField("PatrollerId", T.StringType()),
    T.StructField("Infraction", T.StringType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("LicensePlate", T.StringType()),
    T.StructField("LicensePlateState", T.StringType()),
])

# Vendor feed B as written in its CSV files (header names).
FEED_B_CSV = T.StructType([
    T.StructField("TIME_SEEN", T.TimestampNTZType()),
    T.StructField("SCAN_SIDE", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("PLATE", T.StringType()),
])

# Landed feed rows carry their file and line (header is line 1).
LANDED = [T.StructField("src_file", T.StringType(), False), T.StructField("src_line", T.IntegerType(), False)]

# The staged roads table.
ROADS = T.StructType([
    T.StructField("segment", T.LongType(), False),
    T.StructField("nom_voie", T.StringType()),
    T.StructField("typ_voie", T.StringType()),
    T.StructField("sens_cir", T.IntegerType()),
    T.StructField("classe", T.IntegerType()),
    T.StructField("arr_gch", T.StringType()),
    T.StructField("arr_drt", T.StringType()),
    T.StructField("geometry", LINE),
])
