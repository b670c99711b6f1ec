"""The jobs.  Each job has a DataFrame-level function and a ``run_*`` function that
reads the tables it needs from a folder of Parquet tables and returns the result."""
