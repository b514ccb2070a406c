"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that wraps a job writes the job's output to a scratch directory and returns it. To persist the
output, call the job with your own directory. Most queries have a `.sql` file of the same name with an
equivalent DuckDB implementation; the tests compare the two results.
"""
