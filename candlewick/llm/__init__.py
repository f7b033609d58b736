"""Training-data operators: from raw documents and pages to a mixed, deduplicated, tokenised corpus.

Each module holds one operator as ``DataFrame -> DataFrame`` functions. ``jobs`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their code, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
