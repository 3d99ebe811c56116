"""Training-corpus preparation: language labelling, quality rules, near-duplicates, mixing,
packing, licence and URL filters, exact vector search, archive audits and token counts.

Every operator takes DataFrames and returns DataFrames.  Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
