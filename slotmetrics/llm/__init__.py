"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra input columns pass through, unless overwritten by an output column of the same name.
- Results are deterministic and independent of partitioning, so task retries produce the same output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
