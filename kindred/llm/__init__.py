"""Prepare language model training data from raw documents: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle array routines and models by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
