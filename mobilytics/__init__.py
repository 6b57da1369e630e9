"""mobilytics: Spark jobs that turn a mobile operator's raw monthly extracts into typed
feed tables, reports and one wide feature profile per subscriber.

Everything is expressed with the DataFrame API so Catalyst plans the work; functions take
DataFrames (or a session and a folder of tables) and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# The few pandas UDFs ship their code with each task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "plans", "operators", "streaming", "jobs"]
