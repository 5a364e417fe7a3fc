"""Prebuilt jobs. Each takes a SparkSession and a landing folder and returns its result as a DataFrame.

Jobs that write tables also take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. The `.sql` file next to each job contains the equivalent DuckDB query, and
the tests compare the two results.
"""
