"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read only `doc_id` and `text`, so other columns may have
any name. They treat null text as an empty string and return one row per input row, including
duplicates and rows with a null `doc_id`. Empty input produces an empty result.

Task code is pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
