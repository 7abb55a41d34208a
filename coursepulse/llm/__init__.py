"""Operators that turn raw text and web pages into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` (pages: ``page_id``, ``url`` and ``html``).
Unless documented otherwise, null text is treated as empty, null ids are passed through, each input
row produces one output row even if it is a duplicate, and other columns are ignored regardless of
their names. Texts are never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
