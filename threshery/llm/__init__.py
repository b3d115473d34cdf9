"""Text corpus preparation for language-model training: filter, deduplicate, mix and tokenize.

The operators read the columns ``doc_id`` (an integer) and ``text``, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- IDs should be unique, but duplicates are tolerated. Null IDs sort last.
- Empty input produces an empty result with the usual schema.
- Other columns are either dropped or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
