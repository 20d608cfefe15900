"""Batch jobs and reports, organized into one package per domain.

Their functions take and return DataFrames. Each package's ``queries`` module runs them on a
directory of tables through ``(spark, data_dir)`` entry points. A ``.sql`` file provides an
independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""
