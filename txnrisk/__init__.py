"""txnrisk: card-payment risk analytics on Spark.

Leakage-safe card history features, evaluation of scored runs, profiling and
feature statistics, stratified preparation and rebalancing, boosted-tree
training with tree attributions, decisioning and audit, streaming feature and
scoring jobs, and live monitoring, all as DataFrame, MLlib and Structured
Streaming operators.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value into Python tasks.

    Executors then run the few pandas steps without the package installed; a
    deployment may still ship it with ``--py-files``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
