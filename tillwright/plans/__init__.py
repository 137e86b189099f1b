"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A plan that wraps a job runs it in a new temporary directory and returns the job's output. Each plan that can be
expressed in SQL has a ``.sql`` file of the same name alongside it, containing the equivalent DuckDB query.
"""

from datetime import datetime

# Default run time. Plans never read the system clock, so their results are reproducible.
RUN_TIME = datetime(2024, 3, 11, 6)
