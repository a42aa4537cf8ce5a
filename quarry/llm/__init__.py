"""Preparing text corpora for language-model training: scanning, filtering, deduplicating, searching and packing documents.

Functions that run on the executors travel with their jobs, so the package
need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
