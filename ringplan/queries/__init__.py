"""Predefined queries. Each takes a SparkSession and the warehouse directory, and returns a DataFrame.

Queries run the jobs with the default plan and write any output to a new scratch directory. Where a query can be
expressed in SQL, a <QUERY_NAME>_SQL constant holds the equivalent DuckDB query over the warehouse tables, and the
tests check that the results match.
"""
