"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame operator; :mod:`rarelab.llm.jobs` applies them to a data directory.
Executor-side code is pickled by value and shipped with each task, so executors need NumPy, PyArrow and
``tokenizers`` but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
