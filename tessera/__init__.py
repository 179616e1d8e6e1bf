"""tessera: DataFrame operators for profiling, cleaning, exact sampling, image
preparation, model fitting and model evaluation on Apache Spark.

Every operator takes and returns Spark DataFrames, so the work on rows runs on
the cluster; only model-sized state (statistics, coefficients, weights) is
brought to the driver.
"""

__version__ = "0.1.0"
