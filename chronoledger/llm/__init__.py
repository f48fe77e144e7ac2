"""Operators that turn a web crawl into training data for language models.

Each operator is a DataFrame transformation. Row-level operators return their input with added
columns, overwriting any input column of the same name. ``queries`` applies each operator to a
folder of tables. Nothing else in the library depends on this package.
"""
