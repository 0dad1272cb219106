"""Numerical kernels that run inside tasks, on batches that Spark has already filtered, partitioned and size-limited."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
