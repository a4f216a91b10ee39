"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and layout."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
