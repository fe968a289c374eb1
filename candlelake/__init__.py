"""Candlelake: ingest, store and analyse daily stock-market bars on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks,
# so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
