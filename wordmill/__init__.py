"""wordmill: batch and streaming text and key/value analytics on Spark.

The library reads line files, directory trees, binary key/value record files
and raw tweet streams; tokenizes and counts words; sums by key; looks words up
in small side lists; runs user map and group-reduce functions; and writes
sharded, key-sorted text or record outputs.  Every operator takes and returns a
DataFrame, so jobs are chains that Spark plans and runs as a whole.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
