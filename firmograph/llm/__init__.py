"""Operators that turn a crawl into training data for language models.

Nothing else in the library depends on this package. Documents are passed as DataFrames with a
``text`` column and, where rows need an identifier, an integer ``doc_id``. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
