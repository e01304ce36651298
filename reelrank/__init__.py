"""reelrank: a Spark-native movie recommendation toolkit.

Collaborative filtering (alternating least squares, grid search, held-out
RMSE, top-k for new and known users), content similarity (tokenizing,
TF-IDF, cosine ranking), catalog and rating ingestion, and rating analytics,
all expressed as DataFrame jobs that scale with the cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions shipped to Python workers (pandas UDFs, grouped maps) are pickled
# by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
