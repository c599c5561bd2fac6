"""Operators that prepare a text corpus for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators treat null text
as empty, process text of any length without truncation, and return an empty result for an empty corpus.
Additional columns may have any name: scoring operators ignore them, and operators that filter or
rewrite a corpus pass them through unchanged. Each operator documents how it handles null IDs and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
