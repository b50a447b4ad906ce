"""Training data preparation for language models: search, deduplication, filtering and layout.

Operators take and return DataFrames. Spark handles partitioning and shuffles, and tasks process
their partitions as NumPy and Arrow arrays. ``queries`` applies each operator to the tables in a
data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
