"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrame to
DataFrame; ``queries`` applies them to the tables of a folder, and
``corpus_pipeline.py`` at the top of the repository chains five of them.

The Python code that runs inside tasks is shipped to the executors by value,
so they need only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
