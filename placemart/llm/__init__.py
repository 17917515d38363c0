"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames, works on whole texts and
keeps its shuffles small when one source, key or group of copies holds a large
share of all rows.  ``queries`` applies each operator to a folder of tables.
"""
