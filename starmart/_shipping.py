"""Shipping Python task code to executors.

Functions that run inside ``mapInPandas`` or state functions are pickled with the
task.  Marking their module "by value" sends the code itself, so executors need only
pandas and pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Mark module ``module_name`` to be pickled by value with task closures."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
