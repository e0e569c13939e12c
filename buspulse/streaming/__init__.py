"""Restartable Structured Streaming jobs.

Each job is a ``StreamJob`` subclass. The function following each class runs the job once over a stored
table and returns the final result. ``<module>_sql`` defines the equivalent queries in DuckDB SQL.
"""
