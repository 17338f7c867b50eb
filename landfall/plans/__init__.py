"""Batch jobs, organized by subject area.

Each module defines DataFrame transforms, followed by its queries: functions that take
``(spark, data_dir)`` and run a transform on the raw tables in that directory. The accompanying
``.sql`` files define equivalent queries in DuckDB SQL (see ``landfall.statements``).
"""
