"""Serialization of the small amount of Python code that runs on executors."""

import sys

from pyspark import cloudpickle


def shipped[Code](code: Code) -> Code:
    """Register a function's or class's module for pickling by value, so executors do not need this package.

    The decorated code may use its own module and installed libraries, but no other marketlens module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[code.__module__])
    return code
