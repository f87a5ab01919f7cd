"""Jobs over a folder of stored tables: each takes ``(spark, root)`` and
returns a DataFrame. Reference SQL for a job, where its result can be stated
in SQL, sits beside it as a module constant (DuckDB dialect, the stored
tables as views under their own names)."""
