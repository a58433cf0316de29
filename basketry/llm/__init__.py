"""Operators for preparing language-model training text.

The functions that Spark ships to Python workers are pickled by value, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
