"""Operators for preparing text corpora and embeddings as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
