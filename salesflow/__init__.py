"""salesflow: fuel-sales workbooks to clean monthly time series, as Spark jobs.

Layers: decoded workbook rows are repaired and typed into *bronze*, conformed
into the wide, year-partitioned *silver* table and unpivoted into the long
monthly *gold* table; reports, quality checks and release-aware views build
on them.  See the README for the full list of jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (workbook decoding, name normalisation) run functions of this
# package.  Shipping them by value lets executors run them without the package
# being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
