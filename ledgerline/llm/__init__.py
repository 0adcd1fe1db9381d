"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and a ``run_*`` function that
applies it to the tables of a folder. Functions that Spark sends to Python
workers travel with the job, so workers need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
