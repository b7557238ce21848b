"""Text corpus preparation for language model training: filtering, deduplication, scoring, formatting and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its functions ship with tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
