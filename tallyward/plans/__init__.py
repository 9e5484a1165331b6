"""Job entry points. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Jobs that write also take `out_dir`, the database directory, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs never modify their input. Keyword-only parameters are job options.
"""
