"""Stream and table analytics on Spark: decoding of raw feeds, running and windowed
aggregates, leaderboards, stream joins, watermarks, per-key state, post text analytics and
delivery to tables, folders and message topics.

Functions of this package that run on executors (per-key state, row writers, partition
pushes) are shipped with the tasks by value, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
