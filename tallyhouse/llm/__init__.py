"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this package. Its code is pickled by value, so executors need its third-party
dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
