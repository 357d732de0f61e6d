"""PySpark jobs for loading and analyzing a retail sales warehouse."""

import sys

from pyspark import cloudpickle

from tillstar.session import build_session
from tillstar.star import Star

__all__ = ["Star", "build_session"]

# Pickle the few Python helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
