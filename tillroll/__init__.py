"""tillroll: retail transaction analytics on Spark DataFrames.

The package turns raw invoice lines into an audited, cleaned sales model and a
customer segmentation:

* ``sources``    reading transaction tables and workbook deliveries, writing results
* ``functions``  column expressions (text normalisation, number and date parsing)
                 and distributed exact statistics (ranks, percentiles)
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, audit, sales
                 summaries, customer features, clustering preparation, k-means,
                 cluster scores and segment naming
* ``plans``      named jobs that read the tables from a folder and compose operators
* ``streaming``  incremental versions of the jobs that keep results current as
                 extract files and workbook deliveries arrive
"""

import sys

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Send this package's task code to executors inside the task itself.

    Pandas and Arrow tasks reference functions of this package; pickling them
    by value means executors need not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
