"""Text corpus preparation for language models: cleaning, deduplication, tokenisation and search.

This subpackage uses the library's shared helpers, and nothing else in the library depends on it.
Its code is pickled by value and shipped with tasks, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
