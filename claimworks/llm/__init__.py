"""Text preprocessing for LLM training: filtering, deduplication, formatting and encoding.

Operators take a DataFrame with `doc_id` and `text`. They read no other columns, so extra columns
cannot cause name collisions. Null text is treated as empty, and documents of any length are
processed without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
