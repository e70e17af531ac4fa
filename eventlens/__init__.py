"""eventlens: click-stream, login, order, payment and message-log analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and whole-stage code generation runs it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Python functions handed to Spark (grouped-state and partition functions)
# travel to the Python workers by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
