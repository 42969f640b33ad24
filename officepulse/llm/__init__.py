"""Operators that turn a raw text corpus into training data for language models.

Each takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns. Operators read
only the columns they reference, so extra columns never collide with internal ones. ``queries``
applies each operator to stored tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
