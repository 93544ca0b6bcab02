"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A `.sql` file named after a job contains the DuckDB reference query that the job is tested against.
"""
