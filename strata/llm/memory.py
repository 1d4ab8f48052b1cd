"""Memory of Python workers, which live on from one job to the next."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Executors get the function below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def give_back() -> None:
    """Return freed memory to the system, where the C library can; a worker would keep it otherwise, idle ones too."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
