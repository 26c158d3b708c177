"""Make executor-side Python self-contained.

Functions handed to ``applyInPandas`` or ``mapInArrow`` are normally pickled
by reference, which requires this package to be installed on every executor.
Modules registered here are pickled by value instead, so their functions (and
the module constants they use) travel with the task; they may only reference
libraries every executor has (numpy, pandas, pyarrow and the standard library).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
