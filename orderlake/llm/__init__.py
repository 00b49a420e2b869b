"""Text corpus preprocessing for language model training.

The operators take *documents*: rows with an integer ``doc_id``, a ``text`` and any additional columns. Unless
documented otherwise, all operators handle edge cases the same way:

* Null text is treated as empty, and text is processed in full regardless of length.
* A null id is a valid id. Rows with the same id and text count as one document, and each row gets its result.
* Additional columns pass through unchanged, except that an output column overwrites a column of the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
