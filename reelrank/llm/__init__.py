"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with
its own parameters, and a job ``(spark, base_dir)`` that applies it to a whole
table. Nothing outside this subpackage depends on it.
"""
