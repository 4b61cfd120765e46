"""The warehouse jobs. Each job is a function ``(spark, tables_dir, ...)`` returning a DataFrame.

Beside each job module, ``<module>_sql.py`` holds DuckDB statements that state what its jobs
return; the tests compare the jobs with them.
"""
