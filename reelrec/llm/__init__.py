"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator as plain functions over DataFrames and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
