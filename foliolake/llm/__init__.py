"""Operators that turn a web crawl into training data for a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of pages with a
``page_id``, a ``url`` and ``html``, and they share these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Every input row is a document. IDs may be null or duplicated; null IDs sort last.
* Other input columns are ignored or passed through. A column that an operator adds replaces an input
  column of the same name.
* Empty input produces an empty result.
* Intermediate results are materialized as tables under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
