"""furrow: Spark jobs for farmer-helpline ticket data.

The package lands monthly ticket extracts (from a JSON API and from
spreadsheet workbooks), cleans and stages them, enriches them with stored
translations and block coordinates, builds calendar and block dimensions,
checks data quality and publishes a denormalised, partitioned reporting
table.  Every step is a DataFrame job; Python runs inside tasks only where
a file format or an external service needs it.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks (workbook codecs, sketches, service
# calls) are shipped by value, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
