"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and the job that runs it on a
folder of tables, ``job(spark, data_dir) -> DataFrame``. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
