"""Ready-made analyses over a folder of tables, and the command-line jobs.

Each function `name(spark, data_dir)` reads the tables it needs from
`data_dir` (`instances.parquet`, `trace_lines.parquet`, `load_series.parquet`,
`initial_centroids.parquet`) and returns the analysis as a DataFrame.
"""
