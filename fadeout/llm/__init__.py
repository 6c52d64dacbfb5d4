"""Text corpus preprocessing for language model training.

A *documents* table has ``doc_id`` and ``text``; some operators also read ``lang`` or ``source``. Each
row is a separate document, even if its id is null or duplicated, and null text is treated as empty.
Other columns never affect results. An operator that adds a column overwrites any column of the same name,
and empty input produces empty output with the usual schema.

Most operators eagerly write intermediate tables to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
