"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own DataFrame interface and one function
``(spark, folder) -> DataFrame`` that applies it to a whole table of a folder.
"""
