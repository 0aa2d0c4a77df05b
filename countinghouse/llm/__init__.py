"""Prepare a text corpus for training language models: clean, deduplicate, tokenise and search it.

Unlike the rest of the library, most of these operators run NumPy and Arrow code in their tasks.
That code is pickled by value and shipped with each job, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
