"""Operators that turn raw documents, web pages and conversations into training data for language models.

Functions that run inside tasks are pickled by value, so executors need the third-party packages from the ``llm``
extra but not this library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
