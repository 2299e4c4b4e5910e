"""boardlens: a PySpark library for monitoring a stock-discussion bulletin board.

The package's functions are serialized by value when Spark ships them to
Python workers, so executors run its pandas UDFs without having the package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
