"""sensorflow: keyed sensor and event analytics on Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``df.transform``.  Column names, thresholds and durations are parameters.
Order-sensitive operators take an explicit order column (``seq``), because a
DataFrame has no row order of its own.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions and classes of this package that Spark sends to executors
    (pandas UDFs, grouped maps, stateful processors) travel by value, so the
    package need not be installed on the executors."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
