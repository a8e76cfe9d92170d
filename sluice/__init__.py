"""sluice: data-quality and model-monitoring jobs for contract feeds, built on Spark.

Every operator takes DataFrames and returns DataFrames; the jobs in
``sluice.plans`` and ``sluice.streaming`` chain them into the runs a data team
schedules (gated ETL, profiling, time slicing, training, monitoring).
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python functions (pandas UDFs, streaming state functions)
# by value with each task, so executors need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
