"""Operators that prepare text corpora for language-model training.

Python code that runs in Spark tasks is sent along with each job, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
