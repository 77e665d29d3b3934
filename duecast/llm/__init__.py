"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to the tables in an
input directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
