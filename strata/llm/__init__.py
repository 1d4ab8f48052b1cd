"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a query function taking
``(spark, base_dir)`` that applies it to a table of that folder. Nothing else
in the library imports this package.
"""
