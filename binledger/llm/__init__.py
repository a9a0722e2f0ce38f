"""Operators that prepare text for LLM training. The rest of the library does not depend on them.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, null text
is treated as empty, each row is processed independently even if it is a duplicate or has no id, and
empty input produces empty output. Operators that return their input rows preserve all other
columns, except that a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
