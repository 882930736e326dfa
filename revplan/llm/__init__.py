"""Operations that prepare text, page and vector tables for training language models.

Functions of this package run inside Python workers.  They are serialized with
their code, so an executor needs pyspark, numpy, pyarrow and (for packing) the
tokenizers library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
