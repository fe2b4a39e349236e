"""curbscan: Spark jobs for geolocated licence-plate reads from patrol vehicles.

The package loads vendor feeds into one typed reads warehouse, selects the reads
of plate studies and manages the plate registry, and matches reads to road
centrelines to derive positions, laps, travel direction and side-of-street
corrections. Everything is expressed as DataFrame operations so that Catalyst
plans and distributes the work.
"""

__version__ = "0.1.0"
