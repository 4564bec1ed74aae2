"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Some operators also require `lang` or
`source`. All operators handle edge cases consistently:

- Null text is treated as an empty string. Long texts are never truncated.
- `doc_id` may be null or duplicated. It labels output rows but is not used as a unique key.
- An empty corpus produces an empty result with the usual schema.
- Other columns are passed through or ignored. A column with the same name as an output column is overwritten.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
