"""Preparation of text corpora for training language models.

Every module holds one operator over DataFrames of documents, web pages or
conversations.  Text work runs in Arrow batches inside the tasks; grouping,
joining and sorting are Spark's.
"""
