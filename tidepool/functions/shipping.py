"""Make Python functions used inside tasks importable-free on executors.

Functions run by pandas UDFs and ``applyInPandas`` are pickled by value for
the modules registered here, so executors need only PySpark and pandas, not
this package, on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
