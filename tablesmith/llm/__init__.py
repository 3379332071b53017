"""Operators that turn a raw text corpus into language-model training data.

Nothing else in the library depends on this package. Each operator reads only the specified input columns, so
other column names never collide with its internal ones.
"""
