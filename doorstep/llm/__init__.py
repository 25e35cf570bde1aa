"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Spark reads, partitions and shuffles them; inside a
task the operators work on a few megabytes of text at a time with Arrow and NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
