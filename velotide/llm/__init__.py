"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them with production settings to stored corpus tables.
"""
