"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns, usually ``doc_id`` and ``text``,
so extra input columns never collide with internal ones. Filter operators return the input columns
unchanged. Nothing outside this package depends on it.
"""
