"""Operators that prepare training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to its input table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
