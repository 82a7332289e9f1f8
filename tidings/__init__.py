"""tidings: collect, label, store and audit news articles with Spark.

The package turns stored feed payloads into one article record, labels
articles through pluggable translation and scoring backends, appends them to a
serving table and a date-partitioned lake, reprocesses the stored history and
audits data quality, with the same DataFrame operators in batch and Structured
Streaming jobs.

Layout:

* ``functions``  – column expressions (dates, text, JSON wire format, verdicts)
* ``sources``    – table, topic, feed and lake readers
* ``operators``  – DataFrame -> DataFrame building blocks
* ``plans``      – named jobs over a folder of tables, ``job(spark, folder)``
* ``streaming``  – the streaming enrichment job and its sinks
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value into Python workers.

    UDFs and ``mapInPandas`` functions defined here then run on executors
    that do not have the package installed, without ``--py-files``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # pyspark absent: nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
