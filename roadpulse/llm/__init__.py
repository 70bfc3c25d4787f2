"""Training-data operators on text corpora: sharding, packing, archiving,
de-duplication, decontamination, secret scans, language-model and quality
scores, and document fingerprints."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need NumPy and
# PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
