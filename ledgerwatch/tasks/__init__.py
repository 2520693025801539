"""Executor-side Python code for file I/O, workbook serialization and HTTP requests.

These modules import nothing else from the package and are pickled by value with the tasks that use
them, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
