"""Operators that prepare a text corpus for language model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
