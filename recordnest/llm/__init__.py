"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator accepts any DataFrame with ``doc_id`` and ``text``. It selects the
columns it needs first, so other column names cannot conflict. Operators that run several Spark jobs materialize
their narrow intermediate tables in shared storage, where they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
