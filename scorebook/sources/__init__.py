"""Readers for tables, ZIP archives, standalone files and the JSON documents they contain."""
