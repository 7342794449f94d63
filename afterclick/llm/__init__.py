"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text`, and share these conventions:

- A document is identified by (`doc_id`, `text`). Rows equal in both count as one document and get the same results.
- Null ids sort last. Null text is treated as having no words.
- Other columns never affect a result unless an operator says so. Columns added by an operator replace input columns
  of the same name. Operators that only filter rows return all columns unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
