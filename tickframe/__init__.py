"""tickframe: forecasting and explaining keyed daily price series on Spark.

Every operator takes and returns DataFrames that hold all symbols at once.
Work is partitioned by symbol (and split further for very long series), so
nothing loops over symbols on the driver.
"""

import sys

from pyspark import cloudpickle

# Functions run inside grouped pandas steps are pickled by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "ret1",
    "gap",
    "ma7",
    "ma14",
    "atr",
    "volchg",
    "ret5",
    "ret10",
    "ma_spread_7_14",
)

__all__ = ["FEATURES"]
