"""Operators that prepare a text corpus for training language models.

Operators that return input rows preserve all input columns. An input column with the same name as
an output column is overwritten; no other name collisions are possible.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
