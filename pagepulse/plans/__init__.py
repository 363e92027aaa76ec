"""Jobs over stored tables: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``access_log``, ``action_log``,
``log_records``, ``group_offsets``).  Functions whose result can be stated in
SQL carry that statement as a module constant (DuckDB dialect, tables as
views) so tests can check the Spark plan against an independent engine.
"""
