"""Sleep analytics for wearable data on Spark, from raw exports to personalized sleep forecasts."""

import sys

from pyspark import cloudpickle

from nightledger.config import Rules

__all__ = ["Rules"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
