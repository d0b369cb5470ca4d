"""Text corpus preprocessing for language model training.

Every operator takes a documents table with `doc_id` and `text` columns. Operators select only the
columns they need, so extra columns can have any name. See `README.md` in this package for a guide.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
