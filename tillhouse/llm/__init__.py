"""Corpus preparation for language-model training: filtering, deduplication, search and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They all
handle edge cases as follows, with operator-specific behaviour described in their own docstrings:

- Rows with a null ``doc_id`` can't be identified in the output, so they are dropped unprocessed.
- Null text is treated as empty. Texts are processed whole, in memory proportional to their length.
- Every other row produces one output row, so duplicate rows produce duplicate results. Rows that
  share an id but differ in text are separate documents.
- Other columns are passed through unread, unless an output column of the same name replaces them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
