"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Their NumPy code is pickled by value with each job, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
