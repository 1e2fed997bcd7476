"""Python functions that run inside Spark tasks on Arrow batches prepared by Spark.

These modules import nothing else from the library and are pickled by value with the task that uses
them, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
