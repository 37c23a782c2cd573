"""Histogram-based gradient-boosted regression trees, trained with Spark aggregations over all rows.

Growing one tree level takes one pass over the data, so 800 trees of depth 6 would take 4,800 passes. Instead, a batch
of trees from one or more models shares each pass:

1. One pass per level aggregates row counts and residual sums by model, tree, node, feature and bin. Each tree uses its
   own sample of rows and features, and all trees use the residuals from the start of the batch.
2. A final pass counts the row overlap between the leaves of the batch's trees. These counts give each tree's exact
   residual sums after all preceding trees, and hence its leaf values. Splits whose gain is now too low are pruned.

Only split selection uses residuals that are stale by a few trees; leaf values and gains never do. With a batch size of
one, this is standard greedy boosting (see Chen and Guestrin, KDD 2016, for regularization and missing value handling).

All sums are exact and sampling is hash-based, so models are unaffected by partitioning, retries and interruptions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not Starcast itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
