"""Training-data operators: tokenising, fingerprints, privacy, archives, de-duplication, language, quality.

Functions of this package that run inside Spark tasks are sent by value, so
executors need only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
