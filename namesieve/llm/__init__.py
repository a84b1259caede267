"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package. Its code is pickled by value, so executors need only third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
