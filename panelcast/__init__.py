"""Explainable forecasts of monthly case counts per location, on Apache Spark."""

import sys

from pyspark import cloudpickle

from panelcast.plans.ingestion import convert
from panelcast.plans.prediction import predict

__all__ = ["convert", "predict"]

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
