"""trendlens: trend analytics over tables and streams of video engagement records.

The package is a set of DataFrame -> DataFrame and Column -> Column operators
built on Spark SQL, MLlib and Structured Streaming:

* ``sources``   read landed API responses, the video topic and stored results.
* ``functions`` column expressions: hashtag extraction, count parsing, noise.
* ``operators`` the relational operators: validation, batching, rankings,
                sliding totals, first-seen filters, similarity, attributions.
* ``plans``     ready-made jobs that wire operators to the input tables.
* ``streaming`` the streaming forms: the consumer job and event-time trends.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas batch functions, state functions)
# are shipped by value, so the workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
