"""Predefined queries: functions that take ``(spark, data_dir)`` and read the standard tables from that directory.

Queries that run a full job write to a new subdirectory of the session's shared directory. To choose the output
path, call the job in ``callgram.jobs`` directly. Each ``*_sql`` module provides DuckDB reference SQL for the
corresponding query module, and the tests compare their results.
"""
