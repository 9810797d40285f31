"""parcelkit: Spark-native cleaning, profiling, modelling and recommendation for property listings.

The package is a set of DataFrame operators (``operators``), column expressions
(``functions``), table readers and writers (``sources``), end-to-end jobs
(``plans``) and streaming jobs (``streaming``). Every job takes a SparkSession and
the folder holding the input tables, and returns a lazy DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
