"""Operators that turn a raw corpus into training data for language models.

Document tables have ``doc_id`` and ``text`` columns. Operators that compute document metrics return
only the id and their own output columns, which avoids name collisions with other input columns.
Operators that filter or rewrite documents return exactly the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with each job so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
