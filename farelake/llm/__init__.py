"""Operators that prepare text corpora for training language models.

Nothing else in farelake depends on this package. `jobs` applies each operator to a directory of
tables; the other modules define the operators, which take DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
