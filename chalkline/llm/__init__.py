"""Operators that prepare a text corpus for training language models.

All operators take their input column names as parameters. Row-wise operators append columns to the input,
replacing any with the same name; the others return their own schema and ignore extra input columns. Null
text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and input text is never truncated. Empty
input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
