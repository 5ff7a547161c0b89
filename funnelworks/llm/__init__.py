"""Preparation of text corpora for language-model training.

Operators take DataFrames with an id and a text column and return results
keyed by that id; :mod:`funnelworks.llm.jobs` applies them to the stored
tables of a data folder.

Conventions shared by all operators, unless a docstring says otherwise:

* a NULL text counts as the empty text;
* whole texts are processed, whatever their length;
* columns other than the id and the text are never read, so extra columns
  and their names do not matter;
* an empty input gives an empty result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with each job, so executors need numpy
# and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
