"""Prepare a text corpus for LLM training: deduplicate, filter, score, mix and tokenise.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors need numpy, pyarrow and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
