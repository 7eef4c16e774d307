"""Preparation of text corpora for language-model training: filtering, de-duplication, mixing, tokenising.

Nothing outside this subpackage imports it.  Each module holds one operator, which takes
and returns DataFrames, and one job ``(spark, data_dir)`` that applies it to a stored table.
"""
