"""General-purpose helpers with no report-specific logic.

Column functions take and return Spark SQL expression strings. A receipt consists of thousands of small
expressions; passing them to Spark as SQL costs one JVM call instead of several per expression.
"""
