"""Text corpus preparation for language model training: filtering, deduplication, scanning, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Those that add columns
preserve all rows and all other columns; an output column overwrites any input column of the same name.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
