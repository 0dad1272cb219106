"""Operators that turn raw pages and documents into training data for language models.

All operators handle edge cases the same way, unless their docstring says otherwise:

- Null text is treated as empty, and text is never truncated. Tasks process a few megabytes of text per batch but
  never split a document, so a worker needs up to twenty times the size of the longest document in memory.
- A row with a null id is not compared with any other row and gets its own result.
- Duplicate rows count as one document; operators with per-row output return the same result for each.
- An empty input produces an empty result with the usual schema.
- Only the documented columns are read, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
