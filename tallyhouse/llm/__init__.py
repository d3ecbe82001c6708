"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators return
their input rows with additional columns, overwriting any input columns of the same name, and
decode invalid UTF-8 bytes as U+FFFD.
"""
