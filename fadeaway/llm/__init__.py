"""Corpus preparation for language-model training: extraction, filtering, deduplication, scoring and packing.

Operators take DataFrames with ``doc_id`` and ``text``. Those that evaluate each text independently are column
functions. The others preserve the input columns and add their own, overwriting any column with the same name. All
operators process texts of any length without truncation and return no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
