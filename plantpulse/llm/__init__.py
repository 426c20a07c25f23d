"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames, and the
query that applies it to a folder of tables.  Python code runs only inside
tasks, on Arrow batches; Spark partitions and shuffles the work.
"""
