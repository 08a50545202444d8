"""PySpark jobs for a gym chain's monthly club KPI data mart."""

import sys

from pyspark import cloudpickle

from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import build_session
from clubmart.sources.warehouse import Warehouse

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_RULES", "Rules", "Warehouse", "build_session"]
