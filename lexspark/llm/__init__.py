"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface, and the job that
applies it to the ``documents`` or ``pages`` table of a data folder.
"""
