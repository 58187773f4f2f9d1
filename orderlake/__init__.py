"""Sales order analytics, data quality and assistant data jobs on plain Apache Spark.

* ``functions``: Column expressions.
* ``operators``: DataFrame to DataFrame transformations.
* ``sources``: tables, files, databases and the model registry.
* ``plans``: batch jobs that read and write a :class:`~orderlake.sources.lake.Lake`.
* ``streaming``: streaming equivalents of the batch jobs.
* ``queries``: every job exposed as a predefined ``(spark, data_dir)`` function.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so this package
# does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
