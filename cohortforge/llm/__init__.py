"""Operators for preparing language-model training data: deduplication, filtering, mixing, sharding and archives.

Each operator takes DataFrames and returns DataFrames. ``jobs`` applies them
to the tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
