"""Jobs: each loads its tables from a folder, runs operators, and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
input tables as ``<name>.parquet``. Jobs that publish something write it
below the session's shared checkpoint folder and return what they wrote,
read back from storage.
"""
