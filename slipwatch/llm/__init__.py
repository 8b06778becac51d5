"""Preparing text corpora for language-model training: deduplication, filtering, mixing and sharding.

Every operator takes DataFrames and returns a DataFrame.  The functions named after a whole job take
``(spark, tables_dir)`` and read the tables they need from that folder.
"""
