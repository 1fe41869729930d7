"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the query that applies it
to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the package only
# has to be installed where the driver runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
