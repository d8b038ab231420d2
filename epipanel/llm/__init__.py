"""Operators that turn a text corpus into training data for language models.

The NumPy kernels are pickled by value and shipped with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
