"""Millrace: configuration-driven data lake ingestion with PySpark.

Two configuration tables define which flows are due and how each table is read, protected and
written. ``millrace.loads.raw.run_raw_layer`` and ``millrace.loads.bronze.run_bronze_layer`` are
the scheduled entry points; the other packages provide their building blocks.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
