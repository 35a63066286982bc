"""Ingest weather-station readings and detect anomalies with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
