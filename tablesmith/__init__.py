"""Spark jobs that transform wide, messy tables and raw JSON into model-ready data, scores and work lists."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy and Arrow helpers used inside tasks are serialized with the job
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
