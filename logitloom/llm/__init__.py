"""Text corpus preparation for language-model training: filtering, deduplication, mixing, sharding and packing.

Each operator takes and returns DataFrames; :mod:`logitloom.llm.jobs` applies them to stored tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's numpy code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
