"""Shipping of Python task code to executors.

Modules whose functions run inside Python tasks (``mapInPandas``, pandas
UDFs) call ``ship_by_value(__name__)`` so their code travels with the task;
executors then need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
