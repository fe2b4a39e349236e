"""Shipping Python task code to executors.

Functions that run inside Python workers (``mapInPandas``,
``applyInPandas``) are serialised by value, so executors need only Spark,
pandas and NumPy, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when sent to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
