"""Operators that turn a raw corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns unless documented otherwise.
Reporting operators ignore all other columns; operators that filter or rewrite documents pass them
through, regardless of name. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
