"""Operators for preparing text corpora: extraction, filtering, deduplication, tokenising and packaging.

Every operator works on DataFrames of any size: rows are processed in tasks
that hold a bounded batch, groups are reduced before they are shuffled, and
only tables with a stated size bound are broadcast.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
