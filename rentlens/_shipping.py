"""Make executor-side code importable without installing the package.

The few modules whose functions run inside Python tasks are pickled by value,
so executors need only the standard library, pandas and pyarrow, not a copy of
this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    try:
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    except ValueError:
        pass
