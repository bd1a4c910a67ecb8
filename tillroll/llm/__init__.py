"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames with a ``text`` column;
``queries`` applies the operators to the tables of a corpus folder.
"""
