"""Spark jobs that build recommendations and viewer personas for a video platform."""

import sys

from pyspark import cloudpickle

from reelwise.session import build_session
from reelwise.settings import Settings

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings", "build_session"]
