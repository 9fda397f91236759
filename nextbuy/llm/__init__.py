"""Text corpus preparation for language-model training: filtering, deduplication, scanning, tokenizing and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless its docstring
says otherwise, these rules apply:

* Null text is treated as an empty string, and text is never truncated.
* Every row is a document, even if its ``doc_id`` is null or duplicated. Empty input produces an empty result.
* An operator that adds columns overwrites input columns of the same names and passes all others through unchanged.

Executor-side functions are pickled by value with the tasks, so this package needn't be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
