"""matchcast: football fixture analytics on Spark.

The package turns league fixture files and provider feeds into team ratings,
Poisson market probabilities, graded history and reports. Every operator is a
plain function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
