"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise, it returns
the same rows with result columns added; existing columns with the same names are overwritten, and all
other columns pass through. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value to ship their code with the tasks, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
