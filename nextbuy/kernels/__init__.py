"""Linear algebra kernels that built-in Spark functions can't express, applied to one Arrow batch at a time.

These modules depend only on NumPy and Arrow and are pickled by value, so executors don't need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
