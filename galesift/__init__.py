"""Fleet-wide outlier detection for wind farm power time series on Spark."""

import sys

from pyspark import cloudpickle

from galesift.fleet import Fleet
from galesift.settings import ForestSpec, Settings

__all__ = ["Fleet", "ForestSpec", "Settings"]

# Pickle by value so the few functions that run in Python workers are serialized with the job.
# Executors then need only numpy and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
