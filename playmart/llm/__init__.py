"""Text corpus preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

The operators take a DataFrame with `doc_id` and `text` columns. Null text is treated as empty, and words
are delimited by ASCII whitespace (space and the control characters from tab to carriage return).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
