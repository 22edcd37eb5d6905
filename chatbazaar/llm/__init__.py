"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with the columns `doc_id` (a 64-bit integer) and `text`,
plus `lang` or `source` where documented. Other columns pass through unchanged, except that a column
added by an operator overwrites an input column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
