"""Built-in jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`, which defaults to a new temporary directory.
Each module has a companion `*_sql` module with DuckDB reference queries, used to test the jobs that have exact results.
"""
