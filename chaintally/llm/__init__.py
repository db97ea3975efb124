"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Every operator treats null text as
empty, accepts null or duplicate IDs, and returns an empty result for empty input. Operators that
return whole documents pass other columns through unchanged, except that an added column overwrites
an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
