"""Operators that prepare large text corpora for training language models."""

import sys

from taxomatch.operators.workers import ship_by_value

ship_by_value(sys.modules[__name__])
