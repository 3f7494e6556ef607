"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator with its own general interface; :mod:`geotrend.llm.jobs`
applies them to stored tables as ``job(spark, folder)``.
"""

from pyspark import cloudpickle

import geotrend

# Functions that run in tasks travel with their code, so executors need nothing of this package.
cloudpickle.register_pickle_by_value(geotrend)
