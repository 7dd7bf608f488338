"""LLM training data preparation: web archives, deduplication, filtering, mixing and tokenization.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle the library by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(tillhouse)
