"""Prepare text corpora for language model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they ignore other columns, so extra columns cannot cause name collisions. Nothing else
in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
