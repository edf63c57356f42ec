"""The array routines that the corpus operators run inside tasks, each on a bounded piece of the data.

These modules import only each other and are sent to executors by value, so the package does not have
to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
