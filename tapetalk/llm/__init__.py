"""Operators that prepare text corpora for training language models.

`documents` defines the conventions shared by all operators, and `plans` provides a preconfigured
run of each. Nothing else in the library depends on this package. Its Python code is pickled by
value and shipped with each task, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
