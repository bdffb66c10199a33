"""Prepare a text corpus for language model training: extract, filter, deduplicate, encode and shard it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy, pandas, pyarrow and xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
