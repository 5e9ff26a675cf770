"""Ball-by-ball cricket data on Spark: load match documents into tables, then analyse them."""

__version__ = "0.1.0"
