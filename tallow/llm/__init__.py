"""Operators that prepare document collections for training language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
