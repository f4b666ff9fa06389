"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Columns added by an operator overwrite input
columns of the same name; all others pass through unchanged. Nothing else in footfall depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
