"""Operations that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out) and a query that applies it to the
``documents`` or ``pages`` table of a folder.

Functions that run inside tasks travel with the job, so executors need numpy,
pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
