"""Making Python functions that run inside tasks importable there."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Serialise ``module_name``'s functions by value when tasks use them.

    Where the package is installed on every executor this is unnecessary
    but harmless; where it is only on the driver (a notebook, a local
    run) it lets Pandas functions run without an install step.
    """
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
