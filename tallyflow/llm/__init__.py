"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, an operator preserves all rows and columns and adds its output columns, overwriting any
input columns of the same name. The rest of the library does not depend on this package.
"""
