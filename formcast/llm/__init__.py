"""Operators that prepare a text corpus for language model training.

They take *documents*: a DataFrame with a long ``doc_id``, a string ``text`` and any other columns.
Unless documented otherwise:

- ``with_...`` functions preserve all input rows, including duplicates, and all input columns; a
  column with the same name as an output column is overwritten, and no other name can collide;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package. Its code is pickled by value, so executors
need its third-party dependencies installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
