"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and packing.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text``. Null text is treated as empty. Other columns,
regardless of their names, only affect an operator if it is configured to use them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
