"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator returns one row per input row and passes all input columns
through. An output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
