"""Text operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``*_query(spark, source_dir)`` that applies it to the stored tables.
"""
