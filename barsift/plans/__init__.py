"""Whole jobs over a folder of landed tables, each returning a lazy DataFrame."""
