"""Map IP addresses to identities from DHCP leases using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
