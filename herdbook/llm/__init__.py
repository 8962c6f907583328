"""Operators that prepare text corpora for training language models, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to whole tables.
"""
