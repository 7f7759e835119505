"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames plus a job taking ``(spark, data_dir)`` that
applies it to the ``documents`` table. Nothing outside this package imports it.
"""
