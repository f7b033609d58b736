"""DataFrame -> DataFrame operators. None of them reads or writes; all accept streaming inputs
unless their docstring says they need a batch (global ordering across rows)."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their code, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
