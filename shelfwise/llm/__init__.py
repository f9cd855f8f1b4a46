"""Preparing text corpora for training language models.

Each module holds one operator with its own general interface and a job function of
``(spark, source_dir)`` that applies it to the delivered tables.
"""
