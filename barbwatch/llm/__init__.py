"""Corpus preparation for language-model training. The rest of the library does not depend on it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators
read no other columns unless documented. The ``drop_*`` operators return the retained rows with
their input columns unchanged, which avoids column name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
