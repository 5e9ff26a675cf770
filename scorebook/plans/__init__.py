"""Ready-to-run jobs.

Each job takes a SparkSession and a directory of tables (see `open_tables`) and returns a DataFrame.
Jobs that write output accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
