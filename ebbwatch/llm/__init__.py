"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`; some operators also require a `source`.
All three are nullable, duplicate ids and rows are allowed, and extra columns may have any name.
Texts of any length are processed without truncation, and empty input produces empty output. Each
operator documents how it handles other edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
