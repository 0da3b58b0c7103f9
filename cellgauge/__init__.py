"""Mobile-network quality analytics on Apache Spark.

``cellgauge.plans`` contains the built-in jobs. The other packages provide the DataFrame functions
that those jobs are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
