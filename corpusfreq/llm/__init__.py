"""Operators that turn a raw text collection into training data for language models.

Each operator has its own module and works on DataFrames. :mod:`corpusfreq.llm.queries` applies
them to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
