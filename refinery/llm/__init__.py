"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames and
the query that applies it to a folder of corpus tables.
"""
