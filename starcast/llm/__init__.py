"""Operators that prepare text for LLM training: filtering, deduplication, pseudonymization and tokenization.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. The rest of Starcast does not depend on this
package. ``starcast.llm.queries`` runs the operators on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need the third-party dependencies but not Starcast itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
