"""Operators that prepare a text corpus for language model training.

All operators follow the same conventions. Null text is treated as an empty string. Operators that
add columns return exactly one row per input row, including duplicates and rows with null ids, and
overwrite existing columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from matchsieve import errors

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
