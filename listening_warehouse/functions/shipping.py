"""Ship Python helpers to executors by value.

Pandas UDFs and grouped-map functions run in executor Python workers, which may not have this
package installed. Registering a module here makes Spark serialize its functions by value, so
jobs work whether or not the package is importable on the executors.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
