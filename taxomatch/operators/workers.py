"""Shipping Python code that runs inside Spark's Python workers.

Functions given to ``applyInPandas`` or ``mapInArrow`` are pickled by
reference to their module, which then has to be importable on every worker.
Registering a module here pickles its functions by value instead, so the
package runs on executors where it is not installed.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle ``module``'s functions by value when they go to workers."""
    cloudpickle.register_pickle_by_value(module)
