"""Operators that turn a document corpus into training data.

Each module holds one operator with a general interface and a thin job that
applies it to the ``documents`` (or ``conversations``) table of a folder.
"""
