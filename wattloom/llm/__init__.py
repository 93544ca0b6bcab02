"""Text preprocessing for language models: extraction, filtering, deduplication, search, formatting, tokenization.

All operators in this package follow these conventions:

- Each input row is a separate document, even if its id is null or duplicated. Empty input produces empty output.
- Unused columns are passed through. An input column with the same name as an output column is overwritten.
- Intermediate tables are checkpointed to `spark.checkpoint.dir`, so completed steps survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
