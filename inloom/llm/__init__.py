"""Preparing text for language-model training: formatting, cleaning, de-duplication, mixing and packing.

Functions that run inside tasks are shipped to the executors by value, so the
workers need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
