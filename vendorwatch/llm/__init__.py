"""Operators for preparing text corpora: quality, duplicates, tokens, leaks, secrets and web pages."""

import sys

from pyspark import cloudpickle

# Task functions travel to the executors with the job, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
