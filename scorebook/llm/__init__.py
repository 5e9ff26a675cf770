"""Text preprocessing for language model training.

Each operator is a function from DataFrames to a DataFrame; `jobs` runs them on a directory of
tables. Nothing else in the library depends on this package.
"""
