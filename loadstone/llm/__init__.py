"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Operators read columns by name (``doc_id``, ``text``, ...) and ignore or pass through the rest. An
input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
