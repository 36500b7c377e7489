"""Jobs: read the landed tables, run operators, gate, and publish tables.

Every public ``*_job(spark, source_dir)`` function is a complete job over the
tables in ``source_dir`` and returns the resulting DataFrame.
"""
