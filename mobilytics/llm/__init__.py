"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator with a general interface, and a function of
``(spark, folder)`` that applies it to the text tables in a folder.
"""
