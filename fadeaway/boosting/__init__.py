"""Gradient-boosted regression trees, with support for training many models concurrently.

The forecasts require missing-value handling, monotonic constraints and quantile loss, none of which MLlib's boosted
trees support. The implementation follows Friedman (2001), with the histogram-based splits and learned default
directions for missing values from Chen and Guestrin (2016).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
