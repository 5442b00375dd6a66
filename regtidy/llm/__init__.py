"""Preparing text corpora for training language models: filtering, deduplication, tokenizing, packing and sharding."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole, so these need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
