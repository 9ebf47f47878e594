"""Text-corpus operators for preparing language-model training data.

Each module holds one operator on DataFrames and a ready-made job over the landed
tables: personal data, token counts, repeated passages, fingerprints, toxicity, BPE
encoding, source mixing, near-duplicates, nearest neighbours, sharding, whitening of
embeddings, text quality and repair of conversations.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
