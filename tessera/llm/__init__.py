"""Operators that turn a raw text collection into training data for language models.

Each module holds one operator and its general interface; ``queries.py`` applies
them to a folder of tables.  Nothing else in the library imports this package.

Conventions every operator keeps: a NULL text is an empty text, whole texts are
read, input columns an operator does not need are ignored whatever their names,
and an empty input gives an empty result of the same columns.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
