"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators preserve all input rows and columns and add their own columns, overwriting any
with the same name. Null text is treated as empty, null ids sort last, ids need not be unique, and
an empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
