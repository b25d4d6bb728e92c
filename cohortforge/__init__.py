"""cohortforge: cohort studies and outcome prediction on large clinical event tables, on Spark.

Operators take and return DataFrames; ``cohortforge.jobs`` holds one job per
study question, each a function of a Spark session and a data folder.
"""

__version__ = "0.1.0"
