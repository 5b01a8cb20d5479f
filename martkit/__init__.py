"""A PySpark taxi-trip data mart with batch, streaming, graph and machine learning jobs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
