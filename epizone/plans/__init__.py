"""Batch jobs. Each takes a session and the folder of the input tables, and returns its result.

Jobs that publish tables also take ``out_dir``. Beside each module, ``<module>_sql`` states the same results
as plain DuckDB queries, which the tests hold the jobs to.
"""
