"""Text corpus preprocessing for language-model training. Nothing else in the library depends on it.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- each input row produces one output row, so duplicate rows produce duplicate results;
- other columns are passed through, but a result column overwrites an input column of the same name;
- texts are processed whole, and task memory scales only with the longest single text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
