"""Text preprocessing for LLM training: filtering, deduplication, decontamination and tokenization.

Each operator takes a DataFrame and returns its rows with additional columns. Output columns overwrite input
columns of the same name; all others pass through unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
