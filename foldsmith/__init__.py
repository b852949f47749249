"""Profiling, preprocessing, cross-validated experiments and model diagnostics for tabular data on Spark."""

import sys

from pyspark import cloudpickle

from foldsmith.stage import Roles

# Pickle this package by value so its code ships with each task; executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Roles"]
