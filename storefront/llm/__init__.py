"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Nothing else in the library imports this subpackage. As elsewhere, operators take DataFrames, and
their ``run_`` wrappers read the input tables from a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
