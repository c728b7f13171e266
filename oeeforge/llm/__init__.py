"""Preparing text corpora for language-model training: deduplication,
filtering, extraction, decontamination, mixing and vector search.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`oeeforge.llm.queries` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Python code travels with the tasks, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
