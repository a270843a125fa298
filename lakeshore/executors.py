"""Ship the code of executor-side modules with the tasks that run it.

Python that runs inside tasks (feed readers, footer readers, file copies)
is pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
