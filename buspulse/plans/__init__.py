"""Batch jobs and reports.

Each report is a function that takes a SparkSession and the input tables directory. ``<module>_sql``
holds the DuckDB reference queries for ``<module>``, and the tests compare their results.
"""
