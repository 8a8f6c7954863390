"""cohortlab: cohort classification on Spark.

Builds cohorts and labels from tumour sample tables, makes reproducible
stratified splits, selects and reduces expression features, fits and tunes
classifiers and reports ROC curves, per-cohort metrics, feature weights and
ranked predictions, all as Spark DataFrames.

Layout:
    sources    reading the input tables, ingesting raw deliveries, text matrices, model store
    functions  reusable column expressions (normalization, hashing, formatting, budgets)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      the end-to-end jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming ingestion and scoring
"""

__version__ = "0.1.0"


def _ship_task_code_by_value() -> None:
    """Send this package's functions to executors by value, so Python workers run
    the Arrow-batch helpers without the package being installed on them."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_by_value()
