"""End-to-end jobs over a folder of raw tables.

Each public job takes ``(spark, base_dir)`` and returns a DataFrame; jobs
that publish tables also take the folder to publish into.
"""
