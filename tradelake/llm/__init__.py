"""Operators that prepare text, web pages and embeddings for training language models."""

import sys

from tradelake.session import pickle_by_value

# Functions of this package reach the executors with their code.
pickle_by_value(sys.modules[__name__])
