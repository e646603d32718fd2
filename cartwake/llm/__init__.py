"""Text corpus preprocessing for language model training.

Nothing else in Cartwake depends on this package. Functions that run in tasks are pickled by value,
so executors need NumPy, PyArrow and the tokenizer libraries, but not Cartwake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
