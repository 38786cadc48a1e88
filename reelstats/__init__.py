"""reelstats: ratings analytics and data-quality jobs built on Spark.

Python code that runs inside tasks (pandas batch functions) is pickled by
value, so executors do not need this package installed to run it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
