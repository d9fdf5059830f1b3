"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with the columns
it names, and the job ``(spark, data_dir)`` that applies it to a data folder.
"""
