"""Domain constants shared by the jobs.

Every job takes these as keyword defaults so that a caller can override them.
"""

# Time zone of the patrol area; read dates and hours are local to it.
LOCAL_TZ = "America/Montreal"

# High-water mark used when a feed has no stored reads: local midnight of 2021-01-01.
DEFAULT_MARK_LOCAL = "2021-01-01 00:00:00"

# Feed numbers and names as stored in the warehouse.
FEED_A_NO, FEED_A_NAME = 0, "feed_a"
FEED_B_NO, FEED_B_NAME = 1, "feed_b"

# Vehicle id given to feed A reads without a vehicle, and to every feed B read.
MISSING_VEHICLE = "0"
FEED_B_VEHICLE = "1"

# Vehicle ids that stand for several cars.
SHARED_VEHICLES = (MISSING_VEHICLE, FEED_B_VEHICLE)

# Text stored for a missing plate, and the stored plate length of feed A.
PLATE_SENTINEL = "NULL"
PLATE_MAX_LEN = 15

# Stored coordinate type and rounding of feed coordinates.
COORD_TYPE = "decimal(12,10)"
COORD_SCALE = 10

# Reads farther than this from their road are treated as off the network (metres).
NEAR_ROAD_M = 10.0

# A gap longer than this between two reads on a road starts a new lap (seconds).
LAP_GAP_S = 120

# Projected coordinate system used for metric geometry: EPSG:32188,
# NAD83 / MTM zone 8, a transverse Mercator on the GRS80 ellipsoid.
TM_A = 6378137.0
TM_INV_F = 298.257222101
TM_LON0 = -73.5
TM_K0 = 0.9999
TM_FALSE_EASTING = 304800.0
TM_FALSE_NORTHING = 0.0

# Largest table, in estimated bytes, that a job broadcasts to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
