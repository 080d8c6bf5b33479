"""Text corpus preparation for language model training. No other package depends on this one.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Null ids sort last. Rows with the same id but different text are distinct documents, ordered by
  a hash of the text; rows with the same id and text are one document and get the same result.
- Other columns pass through, except that an output column overwrites one with the same name.
- An empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import scoreloom

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(scoreloom)
