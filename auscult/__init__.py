"""Cardiovascular risk analytics on Spark: from raw exam files to an audited screening model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with the tasks that use them and the package
# does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
