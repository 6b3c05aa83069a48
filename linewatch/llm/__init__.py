"""Text corpus preparation for language model training. The rest of linewatch does not use it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
# Functions and classes that run in tasks must therefore not depend on other parts of linewatch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
