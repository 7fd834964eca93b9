"""Operators that prepare a text corpus for training language models; see README.md in this folder.

Operators read only the columns they document, so extra columns may have any name. Empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
