"""Text corpus preprocessing for LLM training: filtering, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
