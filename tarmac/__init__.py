"""tarmac: Spark-native preparation and modelling of delimited flight records.

The package is a set of functions that take and return DataFrames. Column
names are arguments, results stay distributed, and only P- or P^2-sized model
summaries ever reach the driver.

Subpackages
-----------
sources    readers for delivered text (lines, whole files, object stores),
           the typed flight-record parser and the writers/exports.
functions  column expressions: field splitting, lenient numbers, seeded
           random draws.
operators  filters, grouped statistics, joins, layout and user hooks.
models     design matrices, Gram matrices and the regression fits built on
           them (least squares, coordinate descent, elastic net, gradient
           descent, logistic regression).
plans      ready-made jobs over a folder of tables, one per question asked
           of the flight data.
streaming  incremental ingestion and running aggregates.
jobs       command-line programs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value, so batch
    operators (mapInArrow, pandas UDFs) run on executors that do not have the
    package installed. Installing it on the cluster works equally well."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
