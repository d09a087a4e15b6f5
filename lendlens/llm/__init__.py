"""Operators that turn a raw text corpus into training data for language models.

They filter by URL, language and quality, deduplicate lines, passages and documents, detect
benchmark contamination, count tokens, score fluency, and mix sources. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
