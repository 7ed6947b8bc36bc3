"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator from DataFrames to DataFrames. ``queries`` applies
them to whole tables of a folder. Nothing else in the library imports this package.
"""
