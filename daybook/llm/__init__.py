"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Additional columns may
have any name: reports ignore them, and operators that return documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
