"""Preparing text, vectors and web pages as training data: cleaning, deduplication, mixing, packing, search, archives.

Every module holds one operator with a general interface and one function
``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
