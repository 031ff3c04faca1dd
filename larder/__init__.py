"""larder: demand forecasting and ingredient replenishment on Apache Spark.

Raw till order lines and recipe tables go in; clean tables, sales summaries,
per-SKU daily forecasts with hold-out accuracy, and a ranked weekly
ingredient purchase order come out. Every step is a ``DataFrame -> DataFrame``
function; per-SKU model fits and spreadsheet decoding run as pandas tasks on
the executors.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to executors (the per-SKU fitter, the workbook decoder)
# are pickled with their code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
