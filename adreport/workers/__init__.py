"""The small Python helpers that run inside tasks.

These modules import nothing else from the package and are sent to executors by value, so the
package does not have to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
