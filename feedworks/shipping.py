"""Shipping Python code that runs on executors.

The few functions that run in Python workers (JSON text helpers, ordered folds) are pickled by
value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value in Spark tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
