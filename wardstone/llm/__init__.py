"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column, and
follows these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Texts are never truncated, and empty input produces empty output.
- IDs may be null or duplicated. Documents are ordered by ID, nulls last, then by row hash.
- Additional columns may have any name. When an operator returns the input columns, its output
  columns overwrite those with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
