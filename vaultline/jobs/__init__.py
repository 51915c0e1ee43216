"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the vault's tables as
``<name>.parquet``.  A job returns a DataFrame; jobs that store tables write
them under a fresh folder of the shared checkpoint location and return the
stored rows read back.  Where a job's result can be stated in plain SQL, the
SQL sits beside it as a constant (DuckDB dialect, tables addressed by name);
the test suite compares the two.
"""
